-- uses: feature_values
WITH centred AS (
    SELECT
        feature, age_group, value,
        avg(value) OVER (PARTITION BY feature) AS overall_mean,
        avg(value) OVER own_group AS group_mean,
        max(value) OVER own_group > min(value) OVER own_group AS group_varies
    FROM feature_values
    WHERE cohort = 'train'
    WINDOW own_group AS (PARTITION BY feature, age_group)
), squares AS (
    SELECT
        feature,
        map_from_entries(list(DISTINCT (age_group, group_mean))) AS means,
        count(*) AS user_cnt,
        count(DISTINCT age_group) AS group_cnt,
        sum((group_mean - overall_mean) ^ 2) AS between_groups,
        sum((value - group_mean) ^ 2) AS within_groups,
        max(value) > min(value) AS varies,
        bool_or(group_varies) AS varies_within
    FROM centred
    GROUP BY feature
)
SELECT
    feature,
    [means[0], means[1], means[2], means[3], means[4], means[5], means[6]] AS group_means,
    CASE WHEN varies THEN between_groups / (between_groups + within_groups) END AS explained_share,
    CASE WHEN group_cnt > 1 AND varies_within
        THEN (between_groups / (group_cnt - 1)) / (within_groups / (user_cnt - group_cnt))
    END AS f_ratio
FROM squares
