-- Parse delivered lines: each (delivery_id, line_no) once; t is the bag of
-- parsed triples, g the distinct triples.
WITH lines AS (
  SELECT DISTINCT delivery_id, line_no, line FROM nt_lines
), parsed AS (
  SELECT delivery_id, line_no, line,
         regexp_extract(line, '^\s*(<[^>]*>|_:\S+)\s+(<[^>]*>)\s+(<[^>]*>|_:\S*[^\s.]|"[^"\\]*(?:\\.[^"\\]*)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?)\s*\.?\s*(?:#.*)?$', 1) AS s,
         regexp_extract(line, '^\s*(<[^>]*>|_:\S+)\s+(<[^>]*>)\s+(<[^>]*>|_:\S*[^\s.]|"[^"\\]*(?:\\.[^"\\]*)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?)\s*\.?\s*(?:#.*)?$', 2) AS p,
         regexp_extract(line, '^\s*(<[^>]*>|_:\S+)\s+(<[^>]*>)\s+(<[^>]*>|_:\S*[^\s.]|"[^"\\]*(?:\\.[^"\\]*)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?)\s*\.?\s*(?:#.*)?$', 3) AS o
  FROM lines
), t AS (
  SELECT delivery_id, line_no, s, p, o FROM parsed WHERE s <> ''
), g AS (
  SELECT DISTINCT s, p, o FROM t
), copies AS (
  SELECT file, delivery_id, lag(delivery_id) OVER (PARTITION BY file ORDER BY delivered_at, delivery_id) AS previous_delivery_id FROM nt_deliveries
), per AS (SELECT DISTINCT delivery_id, s, p, o FROM t
), pairs AS (SELECT * FROM copies WHERE previous_delivery_id IS NOT NULL)
SELECT pr.file, pr.delivery_id, pr.previous_delivery_id,
  (SELECT count(*) FROM (SELECT s, p, o FROM per WHERE delivery_id = pr.delivery_id EXCEPT SELECT s, p, o FROM per WHERE delivery_id = pr.previous_delivery_id)) AS n_added,
  (SELECT count(*) FROM (SELECT s, p, o FROM per WHERE delivery_id = pr.previous_delivery_id EXCEPT SELECT s, p, o FROM per WHERE delivery_id = pr.delivery_id)) AS n_removed
FROM pairs pr
