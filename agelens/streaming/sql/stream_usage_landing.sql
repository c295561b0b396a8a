-- uses: load_usage_csv
SELECT DISTINCT uid, appid, duration, times, use_date FROM load_usage_csv WHERE status = 'ok'
