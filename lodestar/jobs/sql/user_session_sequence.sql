-- Each user's sessions numbered in time order.
WITH c AS (SELECT DISTINCT sessionid, userid, channel FROM user_session_channel),
t AS (SELECT DISTINCT sessionid, ts FROM session_timestamp),
s AS (SELECT c.sessionid, c.userid, c.channel, t.ts FROM c JOIN t ON c.sessionid = t.sessionid)
SELECT userid, sessionid, ts,
  ROW_NUMBER() OVER (PARTITION BY userid ORDER BY ts ASC NULLS LAST, sessionid ASC) AS session_seq
FROM s WHERE userid IS NOT NULL
