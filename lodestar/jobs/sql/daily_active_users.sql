-- Distinct users per day of session start.
WITH c AS (SELECT DISTINCT sessionid, userid, channel FROM user_session_channel),
t AS (SELECT DISTINCT sessionid, ts FROM session_timestamp),
s AS (SELECT c.sessionid, c.userid, c.channel, t.ts FROM c JOIN t ON c.sessionid = t.sessionid)
SELECT strftime(ts, '%Y-%m-%d') AS date, CAST(COUNT(DISTINCT userid) AS BIGINT) AS active_users
FROM s GROUP BY 1
