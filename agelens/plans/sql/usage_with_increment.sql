-- The log together with its next delivery.
SELECT *, false AS is_new FROM user_app_usage
UNION ALL
SELECT *, true FROM usage_increment
