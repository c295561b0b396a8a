-- uses: usage_with_increment
SELECT
    coalesce(use_date::VARCHAR, 'undated') AS log_day,
    count(*) AS stored_cnt,
    count(*) FILTER (is_added) AS added_cnt,
    sum(copies - 1)::BIGINT AS dropped_cnt,
    coalesce(sum(duration), 0)::BIGINT AS duration_sum
FROM (
    SELECT use_date, duration, count(*) AS copies, bool_and(is_new) AS is_added
    FROM usage_with_increment
    GROUP BY uid, appid, duration, times, use_date
)
GROUP BY use_date
