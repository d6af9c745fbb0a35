-- Payers and net revenue of monthly cohorts up to each later month.
WITH s AS (SELECT c.sessionid, c.userid, c.channel, t.ts FROM (SELECT DISTINCT * FROM user_session_channel) c
  JOIN (SELECT DISTINCT * FROM session_timestamp) t ON c.sessionid = t.sessionid WHERE c.userid IS NOT NULL AND t.ts IS NOT NULL),
x AS (SELECT sessionid, SUM(CASE WHEN refunded IS NOT NULL THEN COALESCE(amount, 0) ELSE 0 END) AS gross,
  SUM(CASE WHEN NOT refunded THEN COALESCE(amount, 0) ELSE 0 END) AS net FROM session_transaction GROUP BY sessionid),
m AS (SELECT s.userid, year(ts) * 12 + month(ts) - 1 AS mon, x.sessionid IS NOT NULL AS paid, COALESCE(net, 0) AS net
  FROM s LEFT JOIN x ON s.sessionid = x.sessionid),
u AS (SELECT userid, MIN(mon) AS cohort FROM m GROUP BY userid),
g AS (SELECT cohort, unnest(range(cohort, (SELECT MAX(mon) FROM m) + 1)) AS mon FROM (SELECT DISTINCT cohort FROM u)),
n AS (SELECT cohort, COUNT(*) AS users FROM u GROUP BY cohort)
SELECT printf('%04d-%02d', g.cohort // 12, g.cohort % 12 + 1) AS cohort_month, (g.mon - g.cohort)::INTEGER AS months_since,
  ANY_VALUE(n.users) AS cohort_users, COUNT(DISTINCT CASE WHEN paid THEN m.userid END) AS paid_users,
  SUM(net)::BIGINT AS net_revenue, SUM(net)::DOUBLE / ANY_VALUE(n.users) AS revenue_per_user
FROM g JOIN n ON g.cohort = n.cohort JOIN u ON u.cohort = g.cohort JOIN m ON m.userid = u.userid AND m.mon <= g.mon
GROUP BY g.cohort, g.mon
