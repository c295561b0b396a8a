-- uses: category_codes
WITH votes AS (
    SELECT uid, code, count(*) AS vote_cnt
    FROM user_app_usage JOIN app_info USING (appid) JOIN category_codes USING (category)
    GROUP BY uid, code
), categories AS (
    SELECT uid, count(*) AS category_cnt, first(code ORDER BY vote_cnt DESC, code) AS top_code
    FROM votes
    GROUP BY uid
)
SELECT
    uid,
    count(appid) AS usage_cnt,
    count(DISTINCT appid) AS usage_appid_cnt,
    count(DISTINCT use_date) AS usage_date_cnt,
    avg(duration) AS duration_mean, max(duration) AS duration_max, stddev_samp(duration) AS duration_std,
    avg(times) AS times_mean, max(times) AS times_max, stddev_samp(times) AS times_std,
    coalesce(max(category_cnt), 0) AS usage_category_cnt,
    max(top_code) AS usage_most_used_category
FROM user_app_usage LEFT JOIN categories USING (uid)
WHERE uid IS NOT NULL
GROUP BY uid
