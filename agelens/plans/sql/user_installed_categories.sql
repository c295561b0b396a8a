-- uses: category_codes, installed_apps
WITH tagged AS (
    SELECT * FROM installed_apps LEFT JOIN (SELECT DISTINCT * FROM app_info WHERE category IS NOT NULL) USING (appid)
), totals AS (
    SELECT uid, count(DISTINCT appid) AS app_cnt, count(*) - count(category) AS uncatalogued_cnt
    FROM tagged
    GROUP BY uid
), vectors AS (
    SELECT
        uid,
        list(coalesce(app_cnt, 0)::INT ORDER BY category) AS category_counts,
        first(category ORDER BY app_cnt DESC, category) FILTER (app_cnt > 0) AS top_category
    FROM (SELECT uid, unnest((SELECT list(category) FROM category_codes)) AS category FROM user_app_actived)
    LEFT JOIN (SELECT uid, category, count(*) AS app_cnt FROM tagged GROUP BY uid, category) USING (uid, category)
    GROUP BY uid
)
SELECT
    uid, coalesce(app_cnt, 0)::INT AS app_cnt, coalesce(uncatalogued_cnt, 0)::INT AS uncatalogued_cnt,
    coalesce(category_counts, []) AS category_counts, top_category
FROM user_app_actived LEFT JOIN totals USING (uid) LEFT JOIN vectors USING (uid)
