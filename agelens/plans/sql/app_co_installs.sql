-- uses: installed_apps
WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY appid) AS user_cnt FROM installed_apps
), pairs AS (
    SELECT
        a.appid, b.appid AS partner_appid, count(*) AS shared_cnt,
        count(*) / (a.user_cnt + b.user_cnt - count(*)) AS jaccard
    FROM owned AS a JOIN owned AS b ON a.uid = b.uid AND a.appid <> b.appid
    GROUP BY a.appid, b.appid, a.user_cnt, b.user_cnt
    HAVING count(*) >= 5
)
SELECT
    appid, (row_number() OVER (PARTITION BY appid ORDER BY jaccard DESC, partner_appid))::INT AS partner_rank,
    partner_appid, shared_cnt, jaccard
FROM pairs
QUALIFY partner_rank <= 10
