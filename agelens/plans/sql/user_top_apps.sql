SELECT
    uid, (row_number() OVER (PARTITION BY uid ORDER BY duration_sum DESC, appid))::INT AS app_rank,
    appid, duration_sum, times_sum, day_cnt
FROM (
    SELECT
        uid, appid, coalesce(sum(duration), 0)::BIGINT AS duration_sum, coalesce(sum(times), 0)::BIGINT AS times_sum,
        count(DISTINCT use_date) AS day_cnt
    FROM user_app_usage
    WHERE uid IS NOT NULL AND appid IS NOT NULL
    GROUP BY uid, appid
)
QUALIFY app_rank <= 5
