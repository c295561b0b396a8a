-- uses: device_rule_votes
SELECT uid AS id, first(prediction ORDER BY vote_cnt DESC, prediction) AS label, list(prediction ORDER BY fold) AS votes
FROM (SELECT *, count(*) OVER (PARTITION BY uid, prediction) AS vote_cnt FROM device_rule_votes WHERE cohort = 'test')
GROUP BY uid
