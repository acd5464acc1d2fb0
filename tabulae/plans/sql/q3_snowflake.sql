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
SELECT x.s AS X, y.s AS Y, e.o AS Z
FROM g y, g yt, g m, g x, g e
WHERE y.p = '<http://ontology.campus.example/univ#subOrganizationOf>' AND y.o = '<http://www.univ1.example>' AND yt.p = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' AND yt.o = '<http://ontology.campus.example/univ#Department>' AND yt.s = y.s
  AND m.p = '<http://ontology.campus.example/univ#memberOf>' AND m.o = y.s AND x.p = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' AND x.o = '<http://ontology.campus.example/univ#Student>' AND x.s = m.s
  AND e.p = '<http://ontology.campus.example/univ#emailAddress>' AND e.s = x.s
