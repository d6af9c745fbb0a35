-- Sessions present in only one of the two session tables.
SELECT sessionid, 'no_timestamp' AS side FROM (SELECT sessionid FROM user_session_channel EXCEPT SELECT sessionid FROM session_timestamp)
UNION ALL
SELECT sessionid, 'no_channel' AS side FROM (SELECT sessionid FROM session_timestamp EXCEPT SELECT sessionid FROM user_session_channel)
