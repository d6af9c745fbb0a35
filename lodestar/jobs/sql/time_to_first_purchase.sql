-- Kaplan-Meier estimate of the share of users without a purchase, per first channel and day.
WITH s AS (SELECT c.sessionid, c.userid, c.channel, t.ts FROM (SELECT DISTINCT * FROM user_session_channel) c
  JOIN (SELECT DISTINCT * FROM session_timestamp) t ON c.sessionid = t.sessionid WHERE c.userid IS NOT NULL AND t.ts IS NOT NULL),
x AS (SELECT DISTINCT sessionid FROM session_transaction),
u AS (SELECT userid, arg_min(struct_pack(c := channel), (ts, s.sessionid)).c AS first_channel, CAST(MIN(ts) AS DATE) AS start,
  CAST(MIN(ts) FILTER (x.sessionid IS NOT NULL) AS DATE) AS bought
  FROM s LEFT JOIN x ON s.sessionid = x.sessionid GROUP BY userid),
d AS (SELECT first_channel, bought IS NOT NULL AS paid,
  date_diff('day', start, COALESCE(bought, (SELECT CAST(MAX(ts) AS DATE) FROM s))) AS days FROM u),
b AS (SELECT first_channel, days, COUNT(*) AS buyers FROM d WHERE paid GROUP BY ALL),
r AS (SELECT b.first_channel, b.days, ANY_VALUE(b.buyers) AS buyers, COUNT(*) AS at_risk
  FROM b JOIN d ON d.first_channel IS NOT DISTINCT FROM b.first_channel AND d.days >= b.days GROUP BY b.first_channel, b.days)
SELECT first_channel, days::INTEGER AS days, at_risk, buyers,
  product(1 - buyers / at_risk) OVER (PARTITION BY first_channel ORDER BY days) AS share_without_purchase
FROM r
