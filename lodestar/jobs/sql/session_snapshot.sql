-- One row per session known to either table.
WITH c AS (SELECT DISTINCT sessionid, userid, channel FROM user_session_channel),
t AS (SELECT DISTINCT sessionid, ts FROM session_timestamp)
SELECT COALESCE(c.sessionid, t.sessionid) AS sessionid, c.userid, c.channel, t.ts,
  c.sessionid IS NOT NULL AS in_channel_table, t.sessionid IS NOT NULL AS in_timestamp_table
FROM c FULL OUTER JOIN t ON c.sessionid = t.sessionid
