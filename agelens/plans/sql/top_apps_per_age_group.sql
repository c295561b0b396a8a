WITH used AS (
    SELECT DISTINCT uid, appid, age_group FROM user_app_usage JOIN age_train USING (uid) WHERE appid IS NOT NULL
), sizes AS (
    SELECT age_group, count(DISTINCT uid) AS group_size, sum(count(DISTINCT uid)) OVER () AS population_size
    FROM used
    GROUP BY age_group
), counts AS (
    SELECT appid, age_group, count(*) AS user_cnt, sum(count(*)) OVER (PARTITION BY appid) AS app_size
    FROM used
    GROUP BY appid, age_group
)
SELECT
    age_group,
    (row_number() OVER (
        PARTITION BY age_group ORDER BY user_cnt * population_size - app_size * group_size DESC, appid
    ))::INT AS app_rank,
    appid, coalesce(category, 'unknow') AS app_cate, user_cnt, app_size * group_size / population_size AS expected_cnt
FROM counts
JOIN sizes USING (age_group)
LEFT JOIN (SELECT appid, min(category) AS category FROM app_info GROUP BY appid) USING (appid)
WHERE user_cnt * population_size > app_size * group_size
QUALIFY app_rank <= 20
