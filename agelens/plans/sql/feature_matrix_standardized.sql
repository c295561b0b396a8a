-- uses: feature_matrix
WITH scales AS (
    SELECT
        avg(duration_mean) AS duration_centre, nullif(stddev_samp(duration_mean), 0) AS duration_unit,
        avg(times_mean) AS times_centre, nullif(stddev_samp(times_mean), 0) AS times_unit,
        avg(usage_most_used_category) AS category_centre,
        nullif(stddev_samp(usage_most_used_category), 0) AS category_unit
    FROM feature_matrix
    WHERE cohort = 'train'
)
SELECT * REPLACE (
    coalesce((SELECT (duration_mean - duration_centre) / duration_unit FROM scales), 0) AS duration_mean,
    coalesce((SELECT (times_mean - times_centre) / times_unit FROM scales), 0) AS times_mean,
    coalesce((SELECT (usage_most_used_category - category_centre) / category_unit FROM scales), 0)
        AS usage_most_used_category
)
FROM feature_matrix
