-- uses: category_codes, profile_texts
SELECT
    column_name,
    value_text,
    (row_number() OVER (PARTITION BY column_name ORDER BY value_text))::INT AS code,
    count(*) AS row_cnt
FROM profile_texts
WHERE cohort = 'train'
GROUP BY column_name, value_text
UNION ALL
SELECT 'category', category, code, row_cnt FROM category_codes
