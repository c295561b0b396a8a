-- What each of the three folds' phone-model rules predicts for each cohort row.
-- uses: cohort_users
WITH users AS (
    SELECT
        cohort, uid, age_group, coalesce(prodname, 'nan') AS phone,
        (row_number() OVER (PARTITION BY cohort, age_group ORDER BY uid) - 1) % 3 AS own_fold
    FROM cohort_users LEFT JOIN user_basic_info USING (uid)
), per_fold AS (
    SELECT *, unnest([0, 1, 2]) AS fold FROM users
), by_phone AS (
    SELECT fold, phone, age_group AS answer
    FROM per_fold
    WHERE cohort = 'train' AND own_fold <> fold
    GROUP BY fold, phone, age_group
    QUALIFY row_number() OVER (PARTITION BY fold, phone ORDER BY count(*) DESC, age_group) = 1
), overall AS (
    SELECT fold, age_group AS fallback
    FROM per_fold
    WHERE cohort = 'train' AND own_fold <> fold
    GROUP BY fold, age_group
    QUALIFY row_number() OVER (PARTITION BY fold ORDER BY count(*) DESC, age_group) = 1
)
SELECT cohort, uid, age_group, own_fold, fold, coalesce(answer, fallback, 0) AS prediction
FROM per_fold LEFT JOIN by_phone USING (fold, phone) LEFT JOIN overall USING (fold)
