-- uses: app_audience_profile, cohort_users, installed_apps, list_lengths, user_usage_features
WITH mean_profiles AS (
    SELECT uid, avg(COLUMNS('_max$|_min$|_mean$|^number_sort$'))
    FROM installed_apps JOIN app_audience_profile USING (appid)
    GROUP BY uid
), users AS (
    SELECT cohort_users.*, coalesce(os, 0)::VARCHAR AS os_text FROM cohort_users LEFT JOIN user_basic_info USING (uid)
), os_codes AS (
    SELECT os_text, (row_number() OVER (ORDER BY os_text))::INT AS code
    FROM users
    WHERE cohort = 'train'
    GROUP BY os_text
)
SELECT
    cohort, uid, age_group,
    coalesce(installed_app_cnt, 0) AS installed_app_cnt,
    coalesce(COLUMNS('_max$|_min$|_mean$|^number_sort$'), 0),
    coalesce(usage_category_cnt, 41) AS usage_category_cnt,
    coalesce(usage_most_used_category, 41) AS usage_most_used_category,
    coalesce(code, 0) AS os
FROM users
LEFT JOIN list_lengths USING (uid)
LEFT JOIN mean_profiles USING (uid)
LEFT JOIN (SELECT uid, usage_category_cnt, usage_most_used_category FROM user_usage_features) USING (uid)
LEFT JOIN os_codes USING (os_text)
