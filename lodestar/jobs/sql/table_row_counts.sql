-- Row and distinct-row counts of the raw tables.
SELECT 'user_session_channel' AS table_name, (SELECT COUNT(*) FROM user_session_channel) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM user_session_channel)) AS distinct_rows
UNION ALL SELECT 'session_timestamp', (SELECT COUNT(*) FROM session_timestamp), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM session_timestamp))
UNION ALL SELECT 'session_transaction', (SELECT COUNT(*) FROM session_transaction), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM session_transaction))
UNION ALL SELECT 'nps', (SELECT COUNT(*) FROM nps), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM nps))
UNION ALL SELECT 'name_gender_lines', (SELECT COUNT(*) FROM name_gender_lines), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM name_gender_lines))
UNION ALL SELECT 'forecast_payloads', (SELECT COUNT(*) FROM forecast_payloads), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM forecast_payloads))
UNION ALL SELECT 'weather_forecast', (SELECT COUNT(*) FROM weather_forecast), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM weather_forecast))
