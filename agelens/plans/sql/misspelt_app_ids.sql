-- uses: installed_apps
SELECT
    appid,
    (SELECT min(appid) FROM app_info WHERE lower(trim(appid, ' ')) = lower(trim(seen.appid, ' '))) AS catalogue_appid,
    (SELECT count(*) FROM user_app_usage WHERE appid = seen.appid) AS event_cnt,
    (SELECT count(*) FROM installed_apps WHERE appid = seen.appid) AS install_cnt
FROM (SELECT appid FROM user_app_usage UNION SELECT appid FROM installed_apps EXCEPT SELECT appid FROM app_info) AS seen
WHERE lower(trim(appid, ' ')) IN (SELECT lower(trim(appid, ' ')) FROM app_info)
