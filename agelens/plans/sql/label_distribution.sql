SELECT
    age_group, count(*) AS user_cnt, count(*) / sum(count(*)) OVER () AS share, (count(*) OVER ())::INT AS group_cnt
FROM age_train
GROUP BY age_group
