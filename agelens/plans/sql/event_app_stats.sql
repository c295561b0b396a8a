-- uses: app_audience_stats
SELECT uid, appid, use_date, app_audience_stats.* EXCLUDE (appid, event_cnt)
FROM user_app_usage LEFT JOIN app_audience_stats USING (appid)
