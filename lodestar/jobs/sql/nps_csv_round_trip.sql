-- Every response row, repeats kept.
SELECT id, created_at, score FROM nps
