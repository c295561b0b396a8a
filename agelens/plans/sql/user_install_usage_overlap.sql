-- uses: installed_apps
WITH used AS (
    SELECT DISTINCT uid, appid FROM user_app_usage WHERE appid IS NOT NULL
), counts AS (
    SELECT
        uid,
        (SELECT count(*) FROM installed_apps WHERE uid = users.uid) AS installed_cnt,
        (SELECT count(*) FROM used WHERE uid = users.uid) AS used_cnt,
        (SELECT count(*) FROM installed_apps JOIN used USING (uid, appid) WHERE uid = users.uid) AS both_cnt
    FROM (SELECT uid FROM user_app_actived UNION SELECT uid FROM user_app_usage WHERE uid IS NOT NULL) AS users
)
SELECT
    *, installed_cnt - both_cnt AS idle_cnt, used_cnt - both_cnt AS unlisted_cnt,
    both_cnt / nullif(installed_cnt, 0) AS used_share
FROM counts
