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
SELECT a.s AS X, n.o AS Y1, e.o AS Y2, t2.o AS Y3
FROM g a, g w, g n, g e, g t2
WHERE a.p = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' AND a.o = '<http://ontology.campus.example/univ#Professor>' AND w.p = '<http://ontology.campus.example/univ#worksFor>' AND w.o = '<http://www.dept0.univ1.example>' AND w.s = a.s
  AND n.p = '<http://ontology.campus.example/univ#name>' AND n.s = a.s AND e.p = '<http://ontology.campus.example/univ#emailAddress>' AND e.s = a.s
  AND t2.p = '<http://ontology.campus.example/univ#telephone>' AND t2.s = a.s
