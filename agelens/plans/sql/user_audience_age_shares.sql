-- uses: cohort_users, installed_apps
WITH per_app AS (
    SELECT own.uid, histogram(age_group) AS peers, count(*) AS peer_cnt
    FROM installed_apps AS own
    JOIN (SELECT * FROM installed_apps JOIN age_train USING (uid)) AS peer
        ON peer.appid = own.appid AND peer.uid <> own.uid
    GROUP BY own.uid, own.appid
), per_user AS (
    SELECT
        uid,
        count(*) AS app_cnt,
        [
            avg(coalesce(peers[0], 0) / peer_cnt),
            avg(coalesce(peers[1], 0) / peer_cnt),
            avg(coalesce(peers[2], 0) / peer_cnt),
            avg(coalesce(peers[3], 0) / peer_cnt),
            avg(coalesce(peers[4], 0) / peer_cnt),
            avg(coalesce(peers[5], 0) / peer_cnt),
            avg(coalesce(peers[6], 0) / peer_cnt)
        ] AS age_shares
    FROM per_app
    GROUP BY uid
)
SELECT cohort, uid, coalesce(app_cnt, 0)::INT AS app_cnt, age_shares FROM cohort_users LEFT JOIN per_user USING (uid)
