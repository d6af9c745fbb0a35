-- Users and their revenue credited to the channel of their first session.
WITH c AS (SELECT DISTINCT sessionid, userid, channel FROM user_session_channel),
t AS (SELECT DISTINCT sessionid, ts FROM session_timestamp),
s AS (SELECT c.sessionid, c.userid, c.channel, t.ts FROM c JOIN t ON c.sessionid = t.sessionid),
x AS (SELECT sessionid, COUNT(*) AS n,
  SUM(CASE WHEN refunded IS NOT NULL THEN COALESCE(amount, 0) ELSE 0 END) AS g,
  SUM(CASE WHEN refunded = false THEN COALESCE(amount, 0) ELSE 0 END) AS net,
  SUM(CASE WHEN refunded = true THEN COALESCE(amount, 0) ELSE 0 END) AS rf
  FROM session_transaction GROUP BY sessionid),
r AS (SELECT userid, channel, ROW_NUMBER() OVER (PARTITION BY userid ORDER BY ts ASC NULLS LAST, sessionid ASC) AS rn
  FROM s WHERE userid IS NOT NULL),
rev AS (SELECT s.userid, COALESCE(SUM(x.g), 0) AS g, COALESCE(SUM(x.net), 0) AS net
  FROM s LEFT JOIN x ON s.sessionid = x.sessionid WHERE s.userid IS NOT NULL GROUP BY s.userid)
SELECT r.channel, CAST(COUNT(*) AS BIGINT) AS users, CAST(SUM(rev.g) AS BIGINT) AS gross_revenue,
  CAST(SUM(rev.net) AS BIGINT) AS net_revenue
FROM r JOIN rev ON r.userid = rev.userid WHERE r.rn = 1 GROUP BY r.channel
