-- uses: profile_cells
WITH counts AS (
    SELECT column_name, count(*) FILTER (cohort = 'train') AS train_cnt, count(*) FILTER (cohort = 'test') AS test_cnt
    FROM profile_cells
    WHERE column_name IN ('gender', 'city', 'prodname', 'color', 'ct', 'carrier', 'os')
    GROUP BY column_name, value
)
SELECT
    column_name,
    count(*) FILTER (train_cnt > 0) AS train_value_cnt,
    count(*) FILTER (test_cnt > 0) AS test_value_cnt,
    coalesce(sum(test_cnt) FILTER (train_cnt = 0), 0)::BIGINT AS unseen_user_cnt,
    sum(abs(
        train_cnt / (SELECT nullif(count(*), 0) FROM age_train) - test_cnt / (SELECT nullif(count(*), 0) FROM age_test)
    )) / 2 AS distance
FROM counts
GROUP BY column_name
