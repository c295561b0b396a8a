-- uses: device_rule_votes
WITH held_out AS (
    SELECT * FROM device_rule_votes WHERE cohort = 'train' AND fold = own_fold
), actual AS (
    SELECT fold, age_group, count(*) AS actual_cnt, count(*) FILTER (prediction = age_group) AS correct_cnt
    FROM held_out
    GROUP BY fold, age_group
), predicted AS (
    SELECT fold, prediction AS age_group, count(*) AS predicted_cnt FROM held_out GROUP BY fold, prediction
)
SELECT
    fold,
    sum(actual_cnt)::BIGINT AS user_cnt,
    1 - sum(correct_cnt) / sum(actual_cnt) AS error_rate,
    sum(actual_cnt * 2 * correct_cnt / (actual_cnt + coalesce(predicted_cnt, 0))) / sum(actual_cnt) AS weighted_f1
FROM actual LEFT JOIN predicted USING (fold, age_group)
GROUP BY fold
