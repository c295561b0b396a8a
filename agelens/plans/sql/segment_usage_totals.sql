WITH users AS (
    SELECT
        uid, age_group::VARCHAR AS age_text, coalesce(gender::VARCHAR, 'nan') AS gender_text,
        coalesce(carrier, 'nan') AS carrier_text
    FROM age_train LEFT JOIN user_basic_info USING (uid)
)
SELECT
    grouping(age_text, gender_text, carrier_text)::INT AS total_level,
    coalesce(age_text, '*') AS age_group, coalesce(gender_text, '*') AS gender, coalesce(carrier_text, '*') AS carrier,
    count(DISTINCT users.uid) AS user_cnt,
    count(DISTINCT usage.uid) AS active_user_cnt,
    count(usage.uid) AS event_cnt,
    count(DISTINCT appid) AS app_cnt,
    coalesce(sum(duration), 0)::BIGINT AS duration_sum,
    duration_sum / nullif(active_user_cnt, 0) AS duration_per_user
FROM users LEFT JOIN user_app_usage AS usage ON usage.uid = users.uid
GROUP BY CUBE (age_text, gender_text, carrier_text)
HAVING count(*) > 0
