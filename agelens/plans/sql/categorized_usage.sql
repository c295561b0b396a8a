-- Each log row once under each distinct category of its app.
SELECT usage.*, coalesce(category, 'unknow') AS category
FROM user_app_usage AS usage
LEFT JOIN (SELECT DISTINCT * FROM app_info WHERE category IS NOT NULL) USING (appid)
