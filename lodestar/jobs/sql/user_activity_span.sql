-- Per user: sessions, first and last session time, active months.
WITH c AS (SELECT DISTINCT sessionid, userid, channel FROM user_session_channel),
t AS (SELECT DISTINCT sessionid, ts FROM session_timestamp),
s AS (SELECT c.sessionid, c.userid, c.channel, t.ts FROM c JOIN t ON c.sessionid = t.sessionid)
SELECT userid, CAST(COUNT(*) AS BIGINT) AS sessions, MIN(ts) AS first_ts, MAX(ts) AS last_ts,
  CAST(COUNT(DISTINCT strftime(ts, '%Y-%m')) AS BIGINT) AS active_months
FROM s WHERE userid IS NOT NULL GROUP BY userid
