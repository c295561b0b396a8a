-- uses: categorized_usage
SELECT
    use_date, category, coalesce(age_group, -1) AS age_group, count(*) AS event_cnt, count(DISTINCT uid) AS user_cnt,
    coalesce(sum(duration), 0)::BIGINT AS duration_sum, coalesce(sum(times), 0)::BIGINT AS times_sum
FROM categorized_usage LEFT JOIN age_train USING (uid)
WHERE use_date IS NOT NULL
GROUP BY ALL
