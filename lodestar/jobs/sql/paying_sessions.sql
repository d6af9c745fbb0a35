-- Sessions with at least one purchase row.
WITH c AS (SELECT DISTINCT sessionid, userid, channel FROM user_session_channel)
SELECT c.sessionid, c.userid, c.channel, CAST(COUNT(*) AS BIGINT) AS transactions
FROM c JOIN session_transaction b ON c.sessionid = b.sessionid GROUP BY 1, 2, 3
