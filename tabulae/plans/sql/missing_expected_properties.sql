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
)
, instances AS (
  SELECT o AS class, s FROM g WHERE p = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>'
), sizes AS (
  SELECT class, count(*) AS n_instances FROM instances GROUP BY class
), have AS (
  SELECT class, p, count(*) AS n_have FROM instances JOIN (SELECT DISTINCT s, p FROM g) USING (s) GROUP BY class, p
)
SELECT class, p, s, n_instances, n_instances - n_have AS n_lacking
FROM have JOIN sizes USING (class) JOIN instances USING (class)
WHERE 100 * n_have >= 99 * n_instances AND (s, p) NOT IN (SELECT s, p FROM g)
