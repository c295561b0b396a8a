-- Each cohort row's twenty raw attributes, one row each, as text.
-- uses: cohort_users
SELECT *
FROM (
    SELECT cohort, age_group, COLUMNS(* EXCLUDE (cohort, uid, age_group))::VARCHAR
    FROM cohort_users LEFT JOIN user_basic_info USING (uid) LEFT JOIN user_behavior_info USING (uid)
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (cohort, age_group))))
