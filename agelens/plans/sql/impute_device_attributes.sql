-- uses: cohort_users
WITH cells AS (
    SELECT cohort, uid, prodname, attribute, value
    FROM (SELECT * FROM cohort_users LEFT JOIN user_basic_info USING (uid))
    UNPIVOT INCLUDE NULLS (
        value FOR attribute IN (ramcapacity, ramleftration, romcapacity, romleftration, fontsize, os)
    )
), known AS (
    SELECT * FROM cells WHERE cohort = 'train' AND value IS NOT NULL
), per_phone AS (
    SELECT prodname, attribute, list_sort(list(value))[(count(*) + 1) // 2] AS of_phone FROM known GROUP BY 1, 2
), overall AS (
    SELECT attribute, list_sort(list(value))[(count(*) + 1) // 2] AS of_all FROM known GROUP BY 1
), filled AS (
    SELECT *, coalesce(value, of_phone, of_all, 0) AS result
    FROM cells LEFT JOIN per_phone USING (prodname, attribute) LEFT JOIN overall USING (attribute)
)
SELECT cohort, uid,
    min(result) FILTER (attribute = 'ramcapacity') AS ramcapacity,
    min(result) FILTER (attribute = 'ramleftration') AS ramleftration,
    min(result) FILTER (attribute = 'romcapacity') AS romcapacity,
    min(result) FILTER (attribute = 'romleftration') AS romleftration,
    min(result) FILTER (attribute = 'fontsize') AS fontsize,
    min(result) FILTER (attribute = 'os') AS os,
    (count(*) - count(value))::INT AS filled_cnt,
    (count(of_phone) FILTER (value IS NULL))::INT AS phone_filled_cnt
FROM filled
GROUP BY cohort, uid
