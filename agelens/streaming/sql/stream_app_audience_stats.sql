-- uses: app_audience_stats
SELECT * FROM app_audience_stats
