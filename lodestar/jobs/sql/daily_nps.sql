-- Daily NPS as a fraction, halves rounded away from zero; the NULL day scores 0.0.
WITH r AS (SELECT DISTINCT id, created_at, score FROM nps),
d AS (SELECT strftime(created_at, '%Y-%m-%d') AS date, COUNT(score) AS n,
  COUNT(*) FILTER (WHERE score IN (9, 10)) AS p, COUNT(*) FILTER (WHERE score BETWEEN 0 AND 6) AS dt
  FROM r GROUP BY 1)
SELECT date, CASE WHEN n = 0 THEN NULL WHEN date IS NULL THEN 0.0
  ELSE sign(p - dt) * ((abs(p - dt) * 200 + n) // (2 * n)) / 100.0 END AS nps_score
FROM d
