-- Visitors, payers, conversion and revenue of every week-channel cell.
WITH c AS (SELECT DISTINCT sessionid, userid, channel FROM user_session_channel),
t AS (SELECT DISTINCT sessionid, ts FROM session_timestamp),
s AS (SELECT c.sessionid, c.userid, c.channel, t.ts FROM c JOIN t ON c.sessionid = t.sessionid),
x AS (SELECT sessionid, COUNT(*) AS n,
  SUM(CASE WHEN refunded IS NOT NULL THEN COALESCE(amount, 0) ELSE 0 END) AS g,
  SUM(CASE WHEN refunded = false THEN COALESCE(amount, 0) ELSE 0 END) AS net
  FROM session_transaction GROUP BY sessionid),
w AS (SELECT s.*, CAST(date_trunc('week', s.ts) AS DATE) AS wk FROM s WHERE s.ts IS NOT NULL AND s.channel IS NOT NULL)
SELECT w.wk AS week_start, w.channel,
  CAST(COUNT(DISTINCT w.userid) AS BIGINT) AS unique_users,
  CAST(COUNT(DISTINCT CASE WHEN x.n > 0 THEN w.userid END) AS BIGINT) AS paid_users,
  COUNT(DISTINCT CASE WHEN x.n > 0 THEN w.userid END)::DOUBLE / NULLIF(COUNT(DISTINCT w.userid), 0) AS conversion_rate,
  CAST(COALESCE(SUM(x.g), 0) AS BIGINT) AS gross_revenue,
  CAST(COALESCE(SUM(x.net), 0) AS BIGINT) AS net_revenue
FROM w LEFT JOIN x ON w.sessionid = x.sessionid GROUP BY 1, 2
