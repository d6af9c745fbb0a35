-- Three users with the largest net revenue per month-channel cell.
WITH c AS (SELECT DISTINCT sessionid, userid, channel FROM user_session_channel),
t AS (SELECT DISTINCT sessionid, ts FROM session_timestamp),
s AS (SELECT c.sessionid, c.userid, c.channel, t.ts FROM c JOIN t ON c.sessionid = t.sessionid),
x AS (SELECT sessionid, COUNT(*) AS n,
  SUM(CASE WHEN refunded IS NOT NULL THEN COALESCE(amount, 0) ELSE 0 END) AS g,
  SUM(CASE WHEN refunded = false THEN COALESCE(amount, 0) ELSE 0 END) AS net,
  SUM(CASE WHEN refunded = true THEN COALESCE(amount, 0) ELSE 0 END) AS rf
  FROM session_transaction GROUP BY sessionid),
m AS (SELECT s.*, strftime(s.ts, '%Y-%m') AS ym FROM s WHERE s.ts IS NOT NULL AND s.channel IS NOT NULL),
u AS (SELECT m.ym, m.channel, m.userid, COALESCE(SUM(x.net), 0) AS net
  FROM m LEFT JOIN x ON m.sessionid = x.sessionid WHERE m.userid IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY ym, channel ORDER BY net DESC, userid ASC) AS rk FROM u)
SELECT ym AS year_month, channel, CAST(rk AS INTEGER) AS rank, userid, CAST(net AS BIGINT) AS net_revenue
FROM r WHERE rk <= 3
