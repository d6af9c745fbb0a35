-- Moves between the channels of each user's successive sessions.
WITH c AS (SELECT DISTINCT sessionid, userid, channel FROM user_session_channel WHERE userid IS NOT NULL),
t AS (SELECT DISTINCT sessionid, ts FROM session_timestamp),
s AS (SELECT c.userid, c.channel AS from_channel,
        lead(c.channel) OVER w AS to_channel, lead(c.sessionid) OVER w AS next_session
      FROM c JOIN t ON c.sessionid = t.sessionid
      WINDOW w AS (PARTITION BY c.userid ORDER BY t.ts ASC NULLS LAST, c.sessionid ASC))
SELECT from_channel, to_channel, COUNT(*) AS transitions, COUNT(DISTINCT userid) AS users
FROM s WHERE next_session IS NOT NULL GROUP BY from_channel, to_channel
