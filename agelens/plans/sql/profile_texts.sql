-- Each cohort row's six categorical device attributes, one row each, as the texts that get coded.
-- uses: cohort_users
SELECT cohort, uid, column_name, coalesce(value_text, 'nan') AS value_text
FROM (
    SELECT cohort, uid, city, prodname, color, ct, carrier, os::VARCHAR AS os
    FROM cohort_users LEFT JOIN user_basic_info USING (uid)
) UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (city, prodname, color, ct, carrier, os))
