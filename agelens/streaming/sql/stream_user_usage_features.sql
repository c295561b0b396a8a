-- uses: user_usage_features
SELECT * FROM user_usage_features
