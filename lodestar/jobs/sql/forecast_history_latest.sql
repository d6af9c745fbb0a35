-- Newest history row per location and day.
WITH m AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY location_id, date ORDER BY created_date DESC NULLS LAST,
  temp DESC NULLS LAST, min_temp DESC NULLS LAST, max_temp DESC NULLS LAST) AS rn FROM weather_forecast)
SELECT location_id, date, temp, min_temp, max_temp, created_date FROM m WHERE rn = 1
