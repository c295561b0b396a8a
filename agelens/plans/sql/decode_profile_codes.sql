-- uses: category_vocabularies, profile_texts
SELECT
    cohort,
    uid,
    list(
        coalesce(code, 0) ORDER BY list_position(['city', 'prodname', 'color', 'ct', 'carrier', 'os'], column_name)
    ) AS codes,
    max(value_text) FILTER (column_name = 'city' AND code > 0) AS city,
    max(value_text) FILTER (column_name = 'prodname' AND code > 0) AS prodname,
    max(value_text) FILTER (column_name = 'color' AND code > 0) AS color,
    max(value_text) FILTER (column_name = 'ct' AND code > 0) AS ct,
    max(value_text) FILTER (column_name = 'carrier' AND code > 0) AS carrier,
    max(value_text) FILTER (column_name = 'os' AND code > 0) AS os
FROM profile_texts LEFT JOIN category_vocabularies USING (column_name, value_text)
GROUP BY cohort, uid
