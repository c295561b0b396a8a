-- One row per user and distinct installed app.
SELECT DISTINCT uid, appid
FROM (SELECT uid, unnest(string_split(appid, '#')) AS appid FROM user_app_actived)
WHERE appid <> ''
