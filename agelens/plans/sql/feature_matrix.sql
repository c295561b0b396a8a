-- uses: list_lengths, user_profile_features, user_usage_features
SELECT
    cohort, uid, age_group,
    coalesce(COLUMNS(* EXCLUDE (cohort, uid, age_group, usage_category_cnt, usage_most_used_category)), 0),
    coalesce(usage_category_cnt, 41) AS usage_category_cnt,
    coalesce(usage_most_used_category, 41) AS usage_most_used_category
FROM (
    SELECT * FROM user_profile_features LEFT JOIN list_lengths USING (uid) LEFT JOIN user_usage_features USING (uid)
)
