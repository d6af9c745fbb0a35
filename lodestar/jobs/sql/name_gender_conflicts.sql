-- Names seen with two or more genders in valid files.
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM name_gender_lines),
d AS (SELECT file_name, line_no, text,
  regexp_matches(text, '^("[^"]*(?:""[^"]*)*"|[^,]*),("[^"]*(?:""[^"]*)*"|[^,]*)$') AS ok
  FROM l WHERE line_no > 1 AND text <> ''),
f AS (SELECT file_name, bool_and(ok) AS file_valid FROM d GROUP BY file_name),
x AS (SELECT d.*, f.file_valid,
  regexp_extract(text, '^("[^"]*(?:""[^"]*)*"|[^,]*),("[^"]*(?:""[^"]*)*"|[^,]*)$', 1) AS f1,
  regexp_extract(text, '^("[^"]*(?:""[^"]*)*"|[^,]*),("[^"]*(?:""[^"]*)*"|[^,]*)$', 2) AS f2
  FROM d JOIN f ON d.file_name = f.file_name),
p AS (SELECT file_name, line_no, ok, file_valid,
  CASE WHEN NOT ok THEN NULL WHEN length(f1) >= 2 AND f1 LIKE '"%"' THEN replace(f1[2:-2], '""', '"') ELSE f1 END AS name,
  CASE WHEN NOT ok THEN NULL WHEN length(f2) >= 2 AND f2 LIKE '"%"' THEN replace(f2[2:-2], '""', '"') ELSE f2 END AS gender
  FROM x),
v AS (SELECT file_name, line_no, name, gender FROM p WHERE file_valid)
SELECT name, CAST(COUNT(DISTINCT gender) AS BIGINT) AS genders, CAST(COUNT(*) AS BIGINT) AS rows FROM v GROUP BY name HAVING COUNT(DISTINCT gender) >= 2
