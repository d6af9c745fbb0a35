-- Cohort retention per channel of each user's first session.
WITH c AS (SELECT DISTINCT sessionid, userid, channel FROM user_session_channel),
t AS (SELECT DISTINCT sessionid, ts FROM session_timestamp),
s AS (SELECT c.sessionid, c.userid, c.channel, t.ts FROM c JOIN t ON c.sessionid = t.sessionid
      WHERE t.ts IS NOT NULL AND c.userid IS NOT NULL),
r AS (SELECT userid, channel, ROW_NUMBER() OVER (PARTITION BY userid ORDER BY ts, sessionid) AS rn FROM s),
a AS (SELECT DISTINCT userid, year(ts) * 12 + month(ts) - 1 AS m FROM s),
f AS (SELECT a.userid, MIN(a.m) AS cohort, ANY_VALUE(r.channel) AS first_channel
      FROM a JOIN r ON a.userid = r.userid AND r.rn = 1 GROUP BY a.userid),
sz AS (SELECT first_channel, cohort, COUNT(*) AS cohort_users FROM f GROUP BY 1, 2)
SELECT f.first_channel, printf('%04d-%02d', f.cohort // 12, f.cohort % 12 + 1) AS cohort_month,
  CAST(a.m - f.cohort AS INTEGER) AS months_since, CAST(sz.cohort_users AS BIGINT) AS cohort_users,
  CAST(COUNT(*) AS BIGINT) AS active_users
FROM a JOIN f ON a.userid = f.userid
JOIN sz ON sz.cohort = f.cohort AND sz.first_channel IS NOT DISTINCT FROM f.first_channel
GROUP BY f.first_channel, f.cohort, a.m - f.cohort, sz.cohort_users
