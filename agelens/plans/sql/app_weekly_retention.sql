-- uses: app_visits
WITH weeks AS (
    SELECT *, min(week) OVER (PARTITION BY uid, appid) AS first_week
    FROM (SELECT DISTINCT uid, appid, date_trunc('week', use_date)::DATE AS week FROM app_visits)
), starters AS (
    SELECT appid, first_week, count(DISTINCT uid) AS starter_cnt FROM weeks GROUP BY appid, first_week
)
SELECT
    appid, first_week, ((week - first_week) // 7)::INT AS week_offset,
    starter_cnt, count(*) AS active_cnt, count(*) / starter_cnt AS retention
FROM weeks JOIN starters USING (appid, first_week)
GROUP BY appid, first_week, week, starter_cnt
