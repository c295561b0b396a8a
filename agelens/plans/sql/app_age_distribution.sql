-- uses: installed_apps
WITH owned AS (
    SELECT * FROM installed_apps JOIN age_train USING (uid)
), population AS (
    SELECT age_group, count(DISTINCT uid) / (SELECT count(DISTINCT uid) FROM owned) AS group_share
    FROM owned
    GROUP BY age_group
), apps AS (
    SELECT appid, count(*) AS app_size, unnest((SELECT list(age_group) FROM population)) AS age_group
    FROM owned
    GROUP BY appid
)
SELECT appid, age_group, count(uid) AS user_cnt, user_cnt / app_size AS share, share / group_share AS lift
FROM apps JOIN population USING (age_group) LEFT JOIN owned USING (appid, age_group)
GROUP BY appid, age_group, app_size, group_share
