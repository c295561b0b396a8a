-- uses: installed_apps
WITH RECURSIVE owners AS (
    SELECT count(DISTINCT uid) AS total FROM installed_apps
), common AS (
    SELECT * FROM installed_apps
    QUALIFY 20 * count(*) OVER (PARTITION BY appid) >= (SELECT greatest(total, 200) FROM owners)
), held(uid, bundle, last_app, app_cnt) AS (
    SELECT uid, appid, appid, 1 FROM common
    UNION ALL
    SELECT uid, bundle || '#' || appid, appid, app_cnt + 1
    FROM held JOIN common USING (uid)
    WHERE appid > last_app
    QUALIFY 20 * count(*) OVER (PARTITION BY bundle, appid) >= (SELECT greatest(total, 200) FROM owners)
)
SELECT
    bundle, app_cnt, count(*) AS user_cnt, count(*) / (SELECT total FROM owners) AS support,
    avg(age_group) AS mean_age_group
FROM held LEFT JOIN age_train USING (uid)
WHERE app_cnt > 1
GROUP BY bundle, app_cnt
