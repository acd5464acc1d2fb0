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
SELECT x.s AS X, y.s AS Y, z.s AS Z
FROM g x, g y, g z, g m, g so, g ud
WHERE x.p = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' AND x.o = '<http://ontology.campus.example/univ#GraduateStudent>' AND y.p = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' AND y.o = '<http://ontology.campus.example/univ#University>' AND z.p = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' AND z.o = '<http://ontology.campus.example/univ#Department>'
  AND m.p = '<http://ontology.campus.example/univ#memberOf>' AND m.s = x.s AND m.o = z.s
  AND so.p = '<http://ontology.campus.example/univ#subOrganizationOf>' AND so.s = z.s AND so.o = y.s
  AND ud.p = '<http://ontology.campus.example/univ#undergraduateDegreeFrom>' AND ud.s = x.s AND ud.o = y.s
