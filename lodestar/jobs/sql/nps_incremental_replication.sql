-- One row per distinct response id.
SELECT DISTINCT id, created_at, score FROM nps
