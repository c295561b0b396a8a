-- uses: active_days
SELECT
    uid, min(use_date) AS start_date, max(use_date) AS end_date, count(*)::INT AS day_cnt,
    sum(event_cnt)::BIGINT AS event_cnt, sum(duration_sum)::BIGINT AS duration_sum
FROM active_days
GROUP BY uid, spell
