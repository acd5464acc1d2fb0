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
SELECT a.s AS X, b.o AS D, c.o AS N, d.o AS E
FROM g a JOIN g b ON b.s = a.s JOIN g c ON c.s = a.s JOIN g d ON d.s = a.s
WHERE a.p = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' AND a.o = '<http://ontology.campus.example/univ#Professor>' AND b.p = '<http://ontology.campus.example/univ#worksFor>' AND c.p = '<http://ontology.campus.example/univ#name>' AND d.p = '<http://ontology.campus.example/univ#emailAddress>'
