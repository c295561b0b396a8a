-- uses: installed_apps
WITH RECURSIVE owners AS (
    SELECT uid, age_group AS label FROM (SELECT DISTINCT uid FROM installed_apps) LEFT JOIN age_train USING (uid)
), priors AS (
    SELECT label AS age_group, count(*) / sum(count(*)) OVER () AS prior FROM owners WHERE label NOT NULL GROUP BY label
), scores(step, uid, label, age_group, score) AS (
    SELECT 0, uid, label, age_group, coalesce((label = age_group)::DOUBLE, prior)
    FROM (SELECT *, unnest((SELECT list(age_group) FROM priors)) AS age_group FROM owners)
    JOIN priors USING (age_group)
    UNION ALL
    SELECT step + 1, uid, label, age_group, coalesce((label = age_group)::DOUBLE, avg(app_score))
    FROM (
        SELECT *, avg(score) OVER (PARTITION BY appid, age_group) AS app_score
        FROM scores JOIN installed_apps USING (uid)
        WHERE step < 10
    )
    GROUP BY step, uid, label, age_group
)
SELECT uid, age_group, score, score / prior AS lift
FROM scores JOIN priors USING (age_group)
WHERE step = 10 AND label IS NULL
