-- Forecasts less the mean error of their location and position on days before the fetch.
WITH p AS (SELECT DISTINCT payload_id, location_id, fetched_at, body FROM forecast_payloads),
o AS (SELECT * FROM p WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'),
e AS (SELECT payload_id, location_id, fetched_at, pos, json_extract(body, '$.daily[' || pos || ']') AS el,
  json_array_length(body, '$.daily') AS len, json_extract(body, '$.timezone_offset') AS tzo
  FROM (SELECT *, unnest(range(7)) AS pos FROM o)),
ok AS (SELECT payload_id FROM e GROUP BY payload_id HAVING MIN(len) >= 7 AND bool_and(
  COALESCE(json_type(el, '$.dt') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
  AND json_type(el, '$.temp.day') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
  AND json_type(el, '$.temp.min') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
  AND json_type(el, '$.temp.max') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false))),
rows AS (SELECT e.payload_id, e.location_id, e.fetched_at, e.pos,
  CAST(json_extract(el, '$.dt') AS DOUBLE) AS dt,
  DATE '1970-01-01' + CAST(floor(CAST(json_extract(el, '$.dt') AS DOUBLE) / 86400) AS INTEGER) AS date,
  CAST(json_extract(el, '$.temp.day') AS DOUBLE) AS temp,
  CAST(json_extract(el, '$.temp.min') AS DOUBLE) AS min_temp,
  CAST(json_extract(el, '$.temp.max') AS DOUBLE) AS max_temp,
  CASE WHEN json_type(tzo) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(tzo AS DOUBLE) END AS tz_offset
  FROM e JOIN ok ON e.payload_id = ok.payload_id),
o2 AS (SELECT location_id, date, arg_max(temp, (reported_at, observation_id)) AS observed
  FROM weather_observations WHERE temp IS NOT NULL GROUP BY 1, 2),
e2 AS (SELECT r.location_id, r.pos, r.date, COUNT(*) AS n, SUM(r.temp - observed) AS total
  FROM rows r JOIN o2 ON r.location_id = o2.location_id AND r.date = o2.date GROUP BY ALL),
k AS (SELECT r.payload_id, r.pos, SUM(n) AS n, SUM(total) AS total FROM rows r JOIN e2
  ON r.location_id = e2.location_id AND r.pos = e2.pos AND e2.date < CAST(r.fetched_at AS DATE) GROUP BY ALL)
SELECT r.payload_id, r.pos::INTEGER AS position, r.location_id, r.date, r.temp, COALESCE(k.n, 0)::BIGINT AS past_errors,
  r.temp - COALESCE(k.total / k.n, 0) AS corrected_temp
FROM rows r LEFT JOIN k ON r.payload_id = k.payload_id AND r.pos = k.pos
