-- uses: judged_lines
SELECT
    line_id,
    status,
    TRY_CAST(fields[1] AS BIGINT) AS uid,
    fields[2] AS appid,
    TRY_CAST(fields[3] AS BIGINT) AS duration,
    TRY_CAST(fields[4] AS BIGINT) AS times,
    TRY_CAST(fields[5] AS DATE) AS use_date
FROM judged_lines
WHERE file_name = 'user_app_usage.csv' AND status <> 'blank'
