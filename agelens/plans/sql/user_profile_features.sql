-- uses: cohort_users, decode_profile_codes
SELECT
    cohort, uid, age_group, gender, codes[1] AS city, codes[2] AS prodname,
    ramcapacity, ramleftration, romcapacity, romleftration, codes[3] AS color, fontsize,
    codes[4] AS ct, codes[5] AS carrier, codes[6] AS os,
    user_behavior_info.* EXCLUDE (uid)
FROM cohort_users
JOIN (SELECT cohort, uid, codes FROM decode_profile_codes) USING (cohort, uid)
LEFT JOIN user_basic_info USING (uid)
LEFT JOIN user_behavior_info USING (uid)
