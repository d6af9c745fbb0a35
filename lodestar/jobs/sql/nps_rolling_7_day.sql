-- NPS over the seven days ending on each day with responses.
WITH r AS (SELECT DISTINCT id, created_at, score FROM nps WHERE created_at IS NOT NULL),
days AS (SELECT DISTINCT CAST(created_at AS DATE) AS day FROM r),
w AS (SELECT days.day, COUNT(r.score) AS n,
  COUNT(*) FILTER (WHERE r.score IN (9, 10)) AS p, COUNT(*) FILTER (WHERE r.score BETWEEN 0 AND 6) AS dt
  FROM days JOIN r ON CAST(r.created_at AS DATE) BETWEEN days.day - 6 AND days.day GROUP BY days.day)
SELECT day, CAST(n AS BIGINT) AS responses, CASE WHEN n = 0 THEN NULL
  ELSE sign(p - dt) * ((abs(p - dt) * 200 + n) // (2 * n)) / 100.0 END AS nps_score
FROM w
