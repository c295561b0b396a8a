-- Each app's log rows and thirty statistics.
SELECT
    appid,
    count(*) AS event_cnt,
    max(duration)::DOUBLE AS duration_max, min(duration)::DOUBLE AS duration_min, avg(duration) AS duration_mean,
    max(duration_average)::DOUBLE AS duration_average_max, min(duration_average)::DOUBLE AS duration_average_min,
    avg(duration_average) AS duration_average_mean,
    max(times)::DOUBLE AS times_max, min(times)::DOUBLE AS times_min, avg(times) AS times_mean,
    max(gender)::DOUBLE AS gender_max, min(gender)::DOUBLE AS gender_min, avg(gender) AS gender_mean,
    max(ramcapacity)::DOUBLE AS ramcapacity_max, min(ramcapacity)::DOUBLE AS ramcapacity_min,
    avg(ramcapacity) AS ramcapacity_mean,
    max(ramleftration)::DOUBLE AS ramleftration_max, min(ramleftration)::DOUBLE AS ramleftration_min,
    avg(ramleftration) AS ramleftration_mean,
    max(romcapacity)::DOUBLE AS romcapacity_max, min(romcapacity)::DOUBLE AS romcapacity_min,
    avg(romcapacity) AS romcapacity_mean,
    max(romleftration)::DOUBLE AS romleftration_max, min(romleftration)::DOUBLE AS romleftration_min,
    avg(romleftration) AS romleftration_mean,
    max(fontsize)::DOUBLE AS fontsize_max, min(fontsize)::DOUBLE AS fontsize_min, avg(fontsize) AS fontsize_mean,
    max(os)::DOUBLE AS os_max, min(os)::DOUBLE AS os_min, avg(os) AS os_mean
FROM (SELECT *, duration / nullif(times, 0) AS duration_average FROM user_app_usage)
LEFT JOIN user_basic_info USING (uid)
WHERE appid IS NOT NULL
GROUP BY appid
