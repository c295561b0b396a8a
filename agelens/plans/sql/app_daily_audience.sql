-- uses: app_visits
WITH daily AS (
    SELECT
        appid, use_date, count(*) AS user_cnt,
        count(*) FILTER (previous IS NULL) AS new_user_cnt,
        count(*) FILTER (previous = use_date - 1) AS returning_user_cnt
    FROM (SELECT *, lag(use_date) OVER (PARTITION BY uid, appid ORDER BY use_date) AS previous FROM app_visits)
    GROUP BY appid, use_date
)
SELECT daily.*, count(DISTINCT uid) AS week_user_cnt
FROM daily
JOIN app_visits AS past ON past.appid = daily.appid AND past.use_date BETWEEN daily.use_date - 6 AND daily.use_date
GROUP BY ALL
