-- uses: profile_cells
SELECT
    cohort, column_name,
    count(*) AS user_cnt, count(*) - count(value) AS null_cnt,
    count(DISTINCT number) + count(DISTINCT value) FILTER (number IS NULL) AS distinct_cnt,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM (
    SELECT
        *, CASE WHEN column_name NOT IN ('city', 'prodname', 'color', 'ct', 'carrier') THEN value::DOUBLE END AS number
    FROM profile_cells
)
GROUP BY cohort, column_name
