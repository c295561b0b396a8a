-- uses: usage_events_enriched, user_usage_features
SELECT uid, appid, duration, times, use_date, category_code AS category, usage_category_cnt, usage_most_used_category
FROM usage_events_enriched LEFT JOIN user_usage_features USING (uid)
