-- Every pair of documents that shares a shingle is compared. Ids are taken to be unique.
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([words[start : start + 4] FOR start IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM words
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON reached.partner = links.doc_id
)
SELECT doc_id, class_id, count(*) - 1 AS n_links
FROM links JOIN (SELECT doc_id, min(partner) AS class_id FROM reached GROUP BY doc_id) USING (doc_id)
GROUP BY doc_id, class_id
