-- Every byte is a row, with the 50 bytes that start there. Ids are taken to be unique.
WITH bytes AS (
    SELECT doc_id, unnest(pairs) AS byte, generate_subscripts(pairs, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(hex(text), '..') AS pairs FROM documents)
), windows AS (
    SELECT *, string_agg(byte, '') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS ahead
    FROM bytes
), repeats AS (
    SELECT *, length(ahead) = 100 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS starts_repeat FROM windows
), covered AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes FROM repeats
), spans AS (
    SELECT *, goes AND NOT lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS starts_span FROM covered
)
SELECT
    doc_id,
    count(byte) AS n_bytes,
    count(*) FILTER (goes) AS n_removed,
    count(*) FILTER (starts_span) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT goes), ''))) AS kept_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
