-- uses: categorized_usage
SELECT
    uid, category, count(*) AS event_cnt, count(DISTINCT appid) AS app_cnt, count(DISTINCT use_date) AS day_cnt,
    coalesce(sum(duration), 0)::BIGINT AS duration_sum, coalesce(sum(times), 0)::BIGINT AS times_sum,
    count(*) / sum(count(*)) OVER (PARTITION BY uid) AS event_share
FROM categorized_usage
WHERE uid IS NOT NULL
GROUP BY uid, category
