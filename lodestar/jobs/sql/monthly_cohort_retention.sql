-- Users of each first-seen month and how many are active each later month.
WITH c AS (SELECT DISTINCT sessionid, userid, channel FROM user_session_channel),
t AS (SELECT DISTINCT sessionid, ts FROM session_timestamp),
s AS (SELECT c.sessionid, c.userid, c.channel, t.ts FROM c JOIN t ON c.sessionid = t.sessionid),
a AS (SELECT DISTINCT userid, year(ts) * 12 + month(ts) - 1 AS m FROM s WHERE ts IS NOT NULL AND userid IS NOT NULL),
f AS (SELECT userid, MIN(m) AS cohort FROM a GROUP BY userid),
sz AS (SELECT cohort, COUNT(*) AS cohort_users FROM f GROUP BY cohort)
SELECT printf('%04d-%02d', f.cohort // 12, f.cohort % 12 + 1) AS cohort_month, CAST(a.m - f.cohort AS INTEGER) AS months_since,
  CAST(sz.cohort_users AS BIGINT) AS cohort_users, CAST(COUNT(*) AS BIGINT) AS active_users
FROM a JOIN f ON a.userid = f.userid JOIN sz ON sz.cohort = f.cohort
GROUP BY f.cohort, a.m - f.cohort, sz.cohort_users
