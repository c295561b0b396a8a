-- uses: judged_lines
SELECT
    file_name, status, count(*) AS line_cnt, min(line_id) AS first_line_id,
    sum(len(fields) - list_count(fields))::BIGINT AS null_field_cnt
FROM judged_lines
GROUP BY file_name, status
