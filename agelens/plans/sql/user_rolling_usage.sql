-- uses: active_days
SELECT
    today.uid, today.use_date,
    count(appid) AS usage_cnt, count(DISTINCT appid) AS usage_appid_cnt,
    count(DISTINCT past.use_date) AS usage_date_cnt,
    avg(duration) AS duration_mean, max(duration) AS duration_max, avg(times) AS times_mean, max(times) AS times_max
FROM active_days AS today
JOIN user_app_usage AS past ON past.uid = today.uid AND past.use_date BETWEEN today.use_date - 6 AND today.use_date
GROUP BY today.uid, today.use_date
