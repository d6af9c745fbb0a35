-- Per day: responses by score class.
WITH r AS (SELECT DISTINCT id, created_at, score FROM nps)
SELECT strftime(created_at, '%Y-%m-%d') AS date, CAST(COUNT(*) AS BIGINT) AS responses,
  CAST(COUNT(*) FILTER (WHERE score IN (9, 10)) AS BIGINT) AS promoters,
  CAST(COUNT(*) FILTER (WHERE score IN (7, 8)) AS BIGINT) AS passives,
  CAST(COUNT(*) FILTER (WHERE score BETWEEN 0 AND 6) AS BIGINT) AS detractors,
  CAST(COUNT(*) FILTER (WHERE score IS NULL) AS BIGINT) AS null_scores,
  CAST(COUNT(*) FILTER (WHERE score < 0 OR score > 10) AS BIGINT) AS out_of_range
FROM r GROUP BY 1
