-- Visitors, payers and conversion of month-channel cells that have a purchase.
WITH c AS (SELECT DISTINCT sessionid, userid, channel FROM user_session_channel),
t AS (SELECT DISTINCT sessionid, ts FROM session_timestamp),
s AS (SELECT c.sessionid, c.userid, c.channel, t.ts FROM c JOIN t ON c.sessionid = t.sessionid),
x AS (SELECT sessionid, COUNT(*) AS n,
  SUM(CASE WHEN refunded IS NOT NULL THEN COALESCE(amount, 0) ELSE 0 END) AS g,
  SUM(CASE WHEN refunded = false THEN COALESCE(amount, 0) ELSE 0 END) AS net,
  SUM(CASE WHEN refunded = true THEN COALESCE(amount, 0) ELSE 0 END) AS rf
  FROM session_transaction GROUP BY sessionid),
m AS (SELECT s.*, strftime(s.ts, '%Y-%m') AS ym FROM s WHERE s.ts IS NOT NULL AND s.channel IS NOT NULL)
SELECT m.ym AS year_month, m.channel,
  CAST(COUNT(DISTINCT m.userid) AS BIGINT) AS unique_users,
  CAST(COUNT(DISTINCT CASE WHEN x.n > 0 THEN m.userid END) AS BIGINT) AS paid_users,
  COUNT(DISTINCT CASE WHEN x.n > 0 THEN m.userid END)::DOUBLE / NULLIF(COUNT(DISTINCT m.userid), 0) AS conversion_rate
FROM m LEFT JOIN x ON m.sessionid = x.sessionid
GROUP BY 1, 2 HAVING COUNT(x.sessionid) > 0
