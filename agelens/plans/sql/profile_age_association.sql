-- uses: profile_cells
WITH cells AS (
    SELECT
        column_name,
        count(*) AS user_cnt,
        sum(count(*)) OVER (PARTITION BY column_name, value) AS value_size,
        sum(count(*)) OVER (PARTITION BY column_name, age_group) AS group_size,
        sum(count(*)) OVER (PARTITION BY column_name) AS total,
        dense_rank() OVER (PARTITION BY column_name ORDER BY value) AS value_no,
        dense_rank() OVER (PARTITION BY column_name ORDER BY age_group) AS group_no
    FROM profile_cells
    WHERE cohort = 'train' AND column_name IN ('gender', 'city', 'prodname', 'color', 'ct', 'carrier', 'os')
    GROUP BY column_name, value, age_group
)
SELECT
    column_name,
    max(value_no) AS value_cnt,
    sum(total * user_cnt * user_cnt / (value_size * group_size) - user_cnt) AS chi_square,
    sqrt(chi_square / max(total) / nullif(least(value_cnt, max(group_no)) - 1, 0)) AS cramers_v,
    sum(user_cnt / total * ln(user_cnt * total / (value_size * group_size))) AS mutual_information
FROM cells
GROUP BY column_name
