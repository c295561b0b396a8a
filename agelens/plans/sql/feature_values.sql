-- The feature matrix with one row per user and feature.
-- uses: feature_matrix
SELECT *
FROM (SELECT cohort, uid, age_group, COLUMNS(* EXCLUDE (cohort, uid, age_group))::DOUBLE FROM feature_matrix)
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (cohort, uid, age_group))))
