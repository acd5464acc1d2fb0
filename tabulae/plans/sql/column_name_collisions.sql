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
), preds AS (
  SELECT DISTINCT p FROM g
), bases AS (
  SELECT p, regexp_replace(regexp_replace(p, '^<(.*)>$', '\1'), '[^A-Za-z0-9_]', '_', 'g') AS base FROM preds
), names AS (
  SELECT p, CASE WHEN count(*) OVER (PARTITION BY lower(base)) > 1 OR lower(base) = 's'
                 THEN base || '_' || substr(md5(p), 1, 8) ELSE base END AS column_name
  FROM bases
)
SELECT lower(base) AS lower_name, count(*) AS n_predicates, list_sort(list(p)) AS predicates
FROM bases GROUP BY lower(base) HAVING count(*) > 1 OR lower(base) = 's'
