-- Each user's channels in session order.
WITH c AS (SELECT DISTINCT sessionid, userid, channel FROM user_session_channel),
t AS (SELECT DISTINCT sessionid, ts FROM session_timestamp),
s AS (SELECT c.sessionid, c.userid, c.channel, t.ts FROM c JOIN t ON c.sessionid = t.sessionid)
SELECT userid, list(channel ORDER BY ts ASC NULLS LAST, sessionid ASC) AS channels, CAST(COUNT(*) AS BIGINT) AS sessions
FROM s WHERE userid IS NOT NULL GROUP BY userid
