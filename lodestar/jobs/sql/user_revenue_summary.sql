-- Per user: sessions, paying sessions and revenue; anonymous sessions as one NULL user.
WITH c AS (SELECT DISTINCT sessionid, userid, channel FROM user_session_channel),
x AS (SELECT sessionid, COUNT(*) AS n,
  SUM(CASE WHEN refunded IS NOT NULL THEN COALESCE(amount, 0) ELSE 0 END) AS g,
  SUM(CASE WHEN refunded = false THEN COALESCE(amount, 0) ELSE 0 END) AS net,
  SUM(CASE WHEN refunded = true THEN COALESCE(amount, 0) ELSE 0 END) AS rf
  FROM session_transaction GROUP BY sessionid)
SELECT c.userid, CAST(COUNT(*) AS BIGINT) AS sessions, CAST(COUNT(x.sessionid) AS BIGINT) AS paid_sessions,
  CAST(COALESCE(SUM(x.g), 0) AS BIGINT) AS gross_revenue, CAST(COALESCE(SUM(x.net), 0) AS BIGINT) AS net_revenue,
  CAST(COALESCE(SUM(x.rf), 0) AS BIGINT) AS refunded_amount
FROM c LEFT JOIN x ON c.sessionid = x.sessionid GROUP BY c.userid
