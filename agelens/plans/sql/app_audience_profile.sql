-- uses: app_audience_stats, app_install_rank, category_codes, user_usage_features
WITH first_users AS (
    SELECT appid, uid
    FROM user_app_usage
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY use_date NULLS LAST, uid NULLS LAST) = 1
)
SELECT
    appid, code AS category, usage_category_cnt, usage_most_used_category, city, prodname, color, ct, carrier,
    figures.* EXCLUDE (appid, event_cnt),
    number_sort,
    coalesce(lowest.category, 'unknow') AS app_cate
FROM app_audience_stats AS figures
JOIN first_users USING (appid)
LEFT JOIN user_basic_info USING (uid)
LEFT JOIN user_usage_features USING (uid)
LEFT JOIN app_install_rank USING (appid)
LEFT JOIN (SELECT appid, min(category) AS category FROM app_info GROUP BY appid) AS lowest USING (appid)
LEFT JOIN category_codes USING (category)
