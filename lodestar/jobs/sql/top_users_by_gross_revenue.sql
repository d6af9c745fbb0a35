-- Ten users with the largest gross revenue (refund state known), ties by user id, NULL last.
WITH c AS (SELECT DISTINCT sessionid, userid FROM user_session_channel)
SELECT c.userid, CAST(SUM(COALESCE(b.amount, 0)) AS BIGINT) AS sum_amount
FROM c LEFT JOIN session_transaction b ON c.sessionid = b.sessionid AND b.refunded IS NOT NULL
GROUP BY c.userid ORDER BY sum_amount DESC, c.userid ASC NULLS LAST LIMIT 10
