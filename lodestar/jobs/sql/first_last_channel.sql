-- Channel of each user's first and last session (NULL ts last, ties by sessionid).
WITH c AS (SELECT DISTINCT sessionid, userid, channel FROM user_session_channel),
t AS (SELECT DISTINCT sessionid, ts FROM session_timestamp),
s AS (SELECT c.sessionid, c.userid, c.channel, t.ts FROM c JOIN t ON c.sessionid = t.sessionid),
r AS (SELECT userid, channel,
  ROW_NUMBER() OVER (PARTITION BY userid ORDER BY ts ASC NULLS LAST, sessionid ASC) AS a,
  ROW_NUMBER() OVER (PARTITION BY userid ORDER BY ts DESC NULLS FIRST, sessionid DESC) AS b
  FROM s WHERE userid IS NOT NULL)
SELECT f.userid, f.channel AS first_channel, l.channel AS last_channel
FROM r f JOIN r l ON f.userid = l.userid AND f.a = 1 AND l.b = 1
