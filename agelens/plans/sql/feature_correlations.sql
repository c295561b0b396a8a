-- uses: feature_values
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    CASE WHEN max(a.value) > min(a.value) AND max(b.value) > min(b.value) THEN corr(a.value, b.value) END AS correlation
FROM feature_values AS a JOIN feature_values AS b USING (cohort, uid)
WHERE cohort = 'train' AND a.feature < b.feature
GROUP BY a.feature, b.feature
