-- uses: installed_apps
WITH counts AS (
    SELECT appid, age_group, count(*) AS user_cnt FROM installed_apps JOIN age_train USING (uid) GROUP BY ALL
), classes AS (
    SELECT
        age_group,
        ln(count(*) / sum(count(*)) OVER ()) AS log_prior,
        (SELECT coalesce(sum(user_cnt), 0) FROM counts WHERE counts.age_group = age_train.age_group)
            + (SELECT count(DISTINCT appid) FROM counts) AS smoothed_total
    FROM age_train
    GROUP BY age_group
), scores AS (
    SELECT
        uid, age_group, count(appid) AS known_app_cnt,
        log_prior + coalesce(sum(ln((coalesce(user_cnt, 0) + 1) / smoothed_total)) FILTER (appid NOT NULL), 0) AS score
    FROM (SELECT uid, unnest((SELECT list(age_group) FROM classes)) AS age_group FROM age_test)
    JOIN classes USING (age_group)
    LEFT JOIN (SELECT * FROM installed_apps WHERE appid IN (SELECT appid FROM counts)) USING (uid)
    LEFT JOIN counts USING (appid, age_group)
    GROUP BY uid, age_group, log_prior
)
SELECT
    uid, max(known_app_cnt)::INT AS known_app_cnt,
    min(age_group) FILTER (score >= best - 1e-9) AS label, max(score) AS log_score
FROM (SELECT *, max(score) OVER (PARTITION BY uid) AS best FROM scores)
GROUP BY uid
