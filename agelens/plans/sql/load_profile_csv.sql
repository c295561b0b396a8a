-- uses: judged_lines
SELECT
    line_id,
    status,
    TRY_CAST(fields[1] AS BIGINT) AS uid,
    TRY_CAST(fields[2] AS INT) AS gender,
    fields[3] AS city,
    fields[4] AS prodname,
    TRY_CAST(fields[5] AS DOUBLE) AS ramcapacity,
    TRY_CAST(fields[6] AS DOUBLE) AS ramleftration,
    TRY_CAST(fields[7] AS DOUBLE) AS romcapacity,
    TRY_CAST(fields[8] AS DOUBLE) AS romleftration,
    fields[9] AS color,
    TRY_CAST(fields[10] AS DOUBLE) AS fontsize,
    fields[11] AS ct,
    fields[12] AS carrier,
    TRY_CAST(fields[13] AS DOUBLE) AS os
FROM judged_lines
WHERE file_name = 'user_basic_info.csv' AND status <> 'blank'
