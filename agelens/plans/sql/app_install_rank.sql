-- uses: installed_apps
SELECT
    appid,
    install_cnt,
    row_number() OVER (ORDER BY install_cnt DESC, appid) AS number_sort,
    coalesce(category, 'unknow') AS app_cate
FROM (SELECT appid, count(*) AS install_cnt FROM installed_apps GROUP BY appid)
LEFT JOIN (SELECT appid, min(category) AS category FROM app_info GROUP BY appid) USING (appid)
