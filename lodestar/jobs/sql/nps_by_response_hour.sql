-- NPS per hour of day over all days.
WITH r AS (SELECT DISTINCT id, created_at, score FROM nps),
h AS (SELECT CAST(hour(created_at) AS INTEGER) AS hour, COUNT(score) AS n,
  COUNT(*) FILTER (WHERE score IN (9, 10)) AS p, COUNT(*) FILTER (WHERE score BETWEEN 0 AND 6) AS dt
  FROM r GROUP BY 1)
SELECT hour, CAST(n AS BIGINT) AS responses, CASE WHEN n = 0 THEN NULL
  ELSE sign(p - dt) * ((abs(p - dt) * 200 + n) // (2 * n)) / 100.0 END AS nps_score
FROM h
