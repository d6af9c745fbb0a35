-- Monthly visitors, payers and revenue by the channel of each user's first session.
WITH s AS (SELECT c.sessionid, c.userid, c.channel, t.ts FROM (SELECT DISTINCT * FROM user_session_channel) c
  JOIN (SELECT DISTINCT * FROM session_timestamp) t ON c.sessionid = t.sessionid WHERE c.userid IS NOT NULL),
x AS (SELECT sessionid, SUM(CASE WHEN refunded IS NOT NULL THEN COALESCE(amount, 0) ELSE 0 END) AS gross,
  SUM(CASE WHEN NOT refunded THEN COALESCE(amount, 0) ELSE 0 END) AS net FROM session_transaction GROUP BY sessionid),
f AS (SELECT userid, channel AS first_channel FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY userid
  ORDER BY ts ASC NULLS LAST, sessionid ASC) AS rn FROM s) WHERE rn = 1 AND channel IS NOT NULL)
SELECT strftime(s.ts, '%Y-%m') AS year_month, first_channel, COUNT(DISTINCT s.userid) AS unique_users,
  COUNT(DISTINCT CASE WHEN x.sessionid IS NOT NULL THEN s.userid END) AS paid_users,
  COUNT(DISTINCT CASE WHEN x.sessionid IS NOT NULL THEN s.userid END)::DOUBLE / COUNT(DISTINCT s.userid) AS conversion_rate,
  COALESCE(SUM(gross), 0)::BIGINT AS gross_revenue, COALESCE(SUM(net), 0)::BIGINT AS net_revenue
FROM s JOIN f ON s.userid = f.userid LEFT JOIN x ON s.sessionid = x.sessionid WHERE s.ts IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(x.sessionid) > 0
