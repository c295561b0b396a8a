-- Each day on which a user used an app.
SELECT DISTINCT uid, appid, use_date
FROM user_app_usage
WHERE uid IS NOT NULL AND appid IS NOT NULL AND use_date IS NOT NULL
