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
), classes AS (
  SELECT s AS term, o AS class FROM g WHERE p = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>'
)
SELECT coalesce(cs.class, 'none') AS subject_class, g.p,
       coalesce(co.class, CASE WHEN g.o LIKE '<%' THEN 'iri' WHEN g.o LIKE '\_:%' ESCAPE '\' THEN 'blank' ELSE 'literal' END) AS object_class,
       count(*) AS n_triples, count(DISTINCT g.s) AS n_subjects, count(DISTINCT g.o) AS n_objects
FROM g LEFT JOIN classes cs ON cs.term = g.s LEFT JOIN classes co ON co.term = g.o
GROUP BY ALL
