-- Every forecast version with the time span in which it was current; equal neighbours are one span.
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
h AS (SELECT location_id, date, temp, min_temp, max_temp, created_date AS ver, 0 AS src, NULL::BIGINT AS pid, NULL::BIGINT AS pos
  FROM weather_forecast UNION ALL SELECT location_id, date, temp, min_temp, max_temp, fetched_at, 1, payload_id, pos FROM rows),
v AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY location_id, date, ver ORDER BY src DESC, pid DESC NULLS LAST,
  pos DESC NULLS LAST, temp DESC NULLS LAST, min_temp DESC NULLS LAST, max_temp DESC NULLS LAST) AS rn FROM h) WHERE rn = 1),
c AS (SELECT *, LAG({'a': temp, 'b': min_temp, 'c': max_temp}) OVER w AS old, ROW_NUMBER() OVER w AS n FROM v
  WINDOW w AS (PARTITION BY location_id, date ORDER BY ver ASC NULLS FIRST)),
k AS (SELECT * FROM c WHERE n = 1 OR old IS DISTINCT FROM {'a': temp, 'b': min_temp, 'c': max_temp})
SELECT location_id, date, ver AS valid_from, LEAD(ver) OVER w AS valid_to, LEAD(ver) OVER w IS NULL AS is_current,
  temp, min_temp, max_temp FROM k WINDOW w AS (PARTITION BY location_id, date ORDER BY ver ASC NULLS FIRST)
