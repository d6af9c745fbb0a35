-- Purchases whose session is unknown to the channel table.
SELECT sessionid, CAST(COUNT(*) AS BIGINT) AS transactions, CAST(SUM(COALESCE(amount, 0)) AS BIGINT) AS amount_sum
FROM session_transaction
WHERE sessionid NOT IN (SELECT sessionid FROM user_session_channel)
GROUP BY sessionid
