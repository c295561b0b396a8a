WITH users AS (SELECT uid FROM age_train UNION SELECT uid FROM age_test)
SELECT
    'usage_null_key' AS check_name,
    count(*) AS checked_cnt,
    count(*) FILTER (uid IS NULL OR appid IS NULL OR use_date IS NULL) AS failed_cnt
FROM user_app_usage
UNION ALL
SELECT 'usage_negative', count(*), count(*) FILTER (duration < 0 OR times < 0) FROM user_app_usage
UNION ALL
SELECT 'usage_zero_times', count(*), count(*) FILTER (times = 0) FROM user_app_usage
UNION ALL
SELECT 'usage_repeated', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_app_usage))
FROM user_app_usage
UNION ALL
SELECT 'usage_unknown_app', count(*), count(appid) FILTER (appid NOT IN (SELECT appid FROM app_info))
FROM user_app_usage
UNION ALL
SELECT 'usage_unknown_user', count(*), count(uid) FILTER (uid NOT IN (SELECT uid FROM user_basic_info))
FROM user_app_usage
UNION ALL
SELECT 'catalogue_repeated', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_info))
FROM app_info
UNION ALL
SELECT 'cohort_overlap', count(*), (SELECT count(*) FROM age_train JOIN age_test USING (uid)) FROM users
UNION ALL
SELECT 'cohort_no_basic', count(*), count(*) FILTER (uid NOT IN (SELECT uid FROM user_basic_info)) FROM users
UNION ALL
SELECT 'cohort_no_behavior', count(*), count(*) FILTER (uid NOT IN (SELECT uid FROM user_behavior_info)) FROM users
UNION ALL
SELECT 'cohort_no_usage', count(*), count(*) FILTER (uid NOT IN (SELECT uid FROM user_app_usage WHERE uid IS NOT NULL))
FROM users
UNION ALL
SELECT 'cohort_no_list', count(*), count(*) FILTER (uid NOT IN (SELECT uid FROM user_app_actived WHERE appid NOT NULL))
FROM users
