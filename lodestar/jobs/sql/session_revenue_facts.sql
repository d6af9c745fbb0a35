-- One row per session with its time and revenue.
WITH c AS (SELECT DISTINCT sessionid, userid, channel FROM user_session_channel),
t AS (SELECT DISTINCT sessionid, ts FROM session_timestamp),
x AS (SELECT sessionid, COUNT(*) AS n,
  SUM(CASE WHEN refunded IS NOT NULL THEN COALESCE(amount, 0) ELSE 0 END) AS g,
  SUM(CASE WHEN refunded = false THEN COALESCE(amount, 0) ELSE 0 END) AS net,
  SUM(CASE WHEN refunded = true THEN COALESCE(amount, 0) ELSE 0 END) AS rf
  FROM session_transaction GROUP BY sessionid)
SELECT c.sessionid, c.userid, c.channel, t.ts, CAST(COALESCE(x.n, 0) AS BIGINT) AS transactions,
  CAST(COALESCE(x.g, 0) AS BIGINT) AS gross_revenue, CAST(COALESCE(x.net, 0) AS BIGINT) AS net_revenue,
  CAST(COALESCE(x.rf, 0) AS BIGINT) AS refunded_amount
FROM c LEFT JOIN t ON c.sessionid = t.sessionid LEFT JOIN x ON c.sessionid = x.sessionid
