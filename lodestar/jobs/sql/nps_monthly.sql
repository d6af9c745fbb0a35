-- Monthly NPS as a fraction, halves rounded away from zero.
WITH r AS (SELECT DISTINCT id, created_at, score FROM nps),
d AS (SELECT strftime(created_at, '%Y-%m') AS year_month, COUNT(score) AS n,
  COUNT(*) FILTER (WHERE score IN (9, 10)) AS p, COUNT(*) FILTER (WHERE score BETWEEN 0 AND 6) AS dt
  FROM r GROUP BY 1)
SELECT year_month, CAST(n AS BIGINT) AS responses, CASE WHEN n = 0 THEN NULL
  ELSE sign(p - dt) * ((abs(p - dt) * 200 + n) // (2 * n)) / 100.0 END AS nps_score
FROM d
