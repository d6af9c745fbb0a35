-- Users per month by whether they were active before, compared month by month.
WITH s AS (SELECT c.sessionid, c.userid, c.channel, t.ts FROM (SELECT DISTINCT * FROM user_session_channel) c
  JOIN (SELECT DISTINCT * FROM session_timestamp) t ON c.sessionid = t.sessionid WHERE c.userid IS NOT NULL AND t.ts IS NOT NULL),
a AS (SELECT DISTINCT userid, year(ts) * 12 + month(ts) - 1 AS mon FROM s),
f AS (SELECT userid, MIN(mon) AS born FROM a GROUP BY userid),
g AS (SELECT unnest(range((SELECT MIN(mon) FROM a), (SELECT MAX(mon) FROM a) + 1)) AS mon),
n AS (SELECT a.mon, COUNT(*) AS active, COUNT(*) FILTER (born = a.mon) AS new, COUNT(b.userid) AS retained
  FROM a JOIN f ON a.userid = f.userid LEFT JOIN a b ON b.userid = a.userid AND b.mon = a.mon - 1 GROUP BY a.mon)
SELECT printf('%04d-%02d', g.mon // 12, g.mon % 12 + 1) AS year_month, COALESCE(n.active, 0) AS active_users,
  COALESCE(n.new, 0) AS new_users, COALESCE(n.retained, 0) AS retained_users,
  COALESCE(n.active - n.new - n.retained, 0) AS returning_users,
  COALESCE(p.active, 0) - COALESCE(n.retained, 0) AS lost_users
FROM g LEFT JOIN n ON n.mon = g.mon LEFT JOIN n p ON p.mon = g.mon - 1
