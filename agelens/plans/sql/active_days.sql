-- Each user's active days. Consecutive days share a `spell`.
SELECT
    uid, use_date, count(*) AS event_cnt, coalesce(sum(duration), 0) AS duration_sum,
    use_date - (row_number() OVER in_time)::INT AS spell,
    use_date - lag(use_date) OVER in_time - 1 AS pause
FROM user_app_usage
WHERE uid IS NOT NULL AND use_date IS NOT NULL
GROUP BY uid, use_date
WINDOW in_time AS (PARTITION BY uid ORDER BY use_date)
