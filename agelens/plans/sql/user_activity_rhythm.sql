-- uses: active_days
SELECT
    uid,
    count(*)::INT AS active_days,
    (count(*) FILTER (isodow(use_date) >= 6))::INT AS weekend_days,
    max(streak)::INT AS longest_streak,
    coalesce(max(pause), 0)::INT AS longest_pause,
    (max(max(use_date)) OVER () - max(use_date))::INT AS days_since_last,
    coalesce(sum(duration_sum) FILTER (isodow(use_date) < 6), 0)::BIGINT AS weekday_duration,
    coalesce(sum(duration_sum) FILTER (isodow(use_date) >= 6), 0)::BIGINT AS weekend_duration
FROM (SELECT *, count(*) OVER (PARTITION BY uid, spell) AS streak FROM active_days)
GROUP BY uid
