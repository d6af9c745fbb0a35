-- Users counted at the month and channel of their first session.
WITH c AS (SELECT DISTINCT sessionid, userid, channel FROM user_session_channel),
t AS (SELECT DISTINCT sessionid, ts FROM session_timestamp),
s AS (SELECT c.sessionid, c.userid, c.channel, t.ts FROM c JOIN t ON c.sessionid = t.sessionid),
r AS (SELECT userid, channel, ts, ROW_NUMBER() OVER (PARTITION BY userid ORDER BY ts ASC NULLS LAST, sessionid ASC) AS rn
  FROM s WHERE userid IS NOT NULL)
SELECT strftime(ts, '%Y-%m') AS year_month, channel, CAST(COUNT(*) AS BIGINT) AS new_users
FROM r WHERE rn = 1 GROUP BY 1, 2
