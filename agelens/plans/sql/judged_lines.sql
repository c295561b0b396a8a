-- Every line of a known export with its status and, if it is accepted, its fields as text.
WITH layouts(file_name, types) AS (
    VALUES
        ('age_train.csv', ['bigint', 'label']),
        ('age_test.csv', ['bigint']),
        ('user_basic_info.csv', [
            'bigint', 'int', 'text', 'text', 'double', 'double', 'double', 'double',
            'text', 'double', 'text', 'text', 'double'
        ]),
        ('user_behavior_info.csv', [
            'bigint', 'double', 'double', 'double', 'double', 'double', 'double', 'double', 'double'
        ]),
        ('user_app_actived.csv', ['bigint', 'text']),
        ('app_info.csv', ['text', 'text']),
        ('user_app_usage.csv', ['bigint', 'text', 'bigint', 'bigint', 'date'])
), lines AS (
    SELECT line_id, file_name, types, regexp_replace(raw_line, '\r\z', '') || ',' AS line
    FROM csv_lines JOIN layouts USING (file_name)
), split AS (
    SELECT *, regexp_extract_all(line, '("(?:[^"]|"")*"|[^",]*),', 1) AS parts
    FROM lines
    WHERE regexp_full_match(line, '(("([^"]|"")*"|[^",]*),)+')
), unquoted AS (
    SELECT line_id, place, type, CASE WHEN part LIKE '"%' THEN replace(part[2:-2], '""', '"') ELSE part END AS part
    FROM (
        SELECT line_id, generate_subscripts(parts, 1) AS place, unnest(types) AS type, unnest(parts) AS part
        FROM split
        WHERE len(parts) = len(types)
    )
), checked AS (
    SELECT
        line_id,
        list(field ORDER BY place) AS fields,
        bool_and(coalesce(CASE
            WHEN field IS NULL THEN type <> 'label'
            WHEN type = 'text' THEN true
            WHEN type = 'date' THEN
                regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(field AS DATE) >= '0001-01-01'
            WHEN type = 'double' THEN
                regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(field AS DOUBLE))
            WHEN NOT regexp_full_match(field, '-?[0-9]+(\.0)?') THEN false
            WHEN type = 'label' THEN TRY_CAST(field AS INT) BETWEEN 0 AND 6
            WHEN type = 'int' THEN TRY_CAST(field AS INT) IS NOT NULL
            ELSE TRY_CAST(field AS BIGINT) IS NOT NULL
        END, false)) AS is_readable
    FROM (
        SELECT *, CASE WHEN part NOT IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'NaN') THEN part END AS field
        FROM unquoted
    )
    GROUP BY line_id
), alone AS (
    SELECT
        line_id, file_name, fields,
        CASE
            WHEN line = ',' THEN 'blank'
            WHEN fields IS NULL THEN 'bad_shape'
            WHEN NOT is_readable THEN 'bad_value'
            WHEN fields[1] IS NULL THEN 'no_key'
            ELSE 'ok'
        END AS verdict
    FROM lines LEFT JOIN checked USING (line_id)
), together AS (
    SELECT
        *,
        CASE
            WHEN verdict = 'ok'
                AND file_name NOT IN ('app_info.csv', 'user_app_usage.csv')
                AND line_id > min(line_id) OVER (PARTITION BY file_name, verdict, TRY_CAST(fields[1] AS BIGINT))
            THEN 'repeated_key'
            ELSE verdict
        END AS status
    FROM alone
)
SELECT line_id, file_name, status, CASE WHEN status = 'ok' THEN fields END AS fields FROM together
