-- The catalogue's categories, numbered from 0.
SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS code, count(*) AS row_cnt
FROM app_info
WHERE category IS NOT NULL
GROUP BY category
