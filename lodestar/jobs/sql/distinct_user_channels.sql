-- Distinct user and channel pairs with their session counts.
WITH c AS (SELECT DISTINCT sessionid, userid, channel FROM user_session_channel)
SELECT userid, channel, CAST(COUNT(*) AS BIGINT) AS sessions FROM c GROUP BY userid, channel
