-- uses: category_codes
SELECT
    user_app_usage.*, category, code AS category_code, duration / nullif(times, 0) AS duration_average,
    user_basic_info.* EXCLUDE (uid)
FROM user_app_usage
LEFT JOIN app_info USING (appid)
LEFT JOIN category_codes USING (category)
LEFT JOIN user_basic_info USING (uid)
