-- Scores of paying users by last purchase time, number of paid sessions and net revenue.
WITH s AS (SELECT c.sessionid, c.userid, c.channel, t.ts FROM (SELECT DISTINCT * FROM user_session_channel) c
  JOIN (SELECT DISTINCT * FROM session_timestamp) t ON c.sessionid = t.sessionid WHERE c.userid IS NOT NULL AND t.ts IS NOT NULL),
x AS (SELECT sessionid, SUM(CASE WHEN refunded IS NOT NULL THEN COALESCE(amount, 0) ELSE 0 END) AS gross,
  SUM(CASE WHEN NOT refunded THEN COALESCE(amount, 0) ELSE 0 END) AS net FROM session_transaction GROUP BY sessionid),
u AS (SELECT userid, MAX(ts) AS last_paid_ts, COUNT(*) AS paid_sessions, SUM(net)::BIGINT AS net_revenue
  FROM s JOIN x ON s.sessionid = x.sessionid GROUP BY userid)
SELECT userid, last_paid_ts, paid_sessions, net_revenue,
  (1 + 5 * (RANK() OVER (ORDER BY last_paid_ts) - 1) // COUNT(*) OVER ())::INTEGER AS recency_score,
  (1 + 5 * (RANK() OVER (ORDER BY paid_sessions) - 1) // COUNT(*) OVER ())::INTEGER AS frequency_score,
  (1 + 5 * (RANK() OVER (ORDER BY net_revenue) - 1) // COUNT(*) OVER ())::INTEGER AS monetary_score
FROM u
