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
SELECT x.s AS X, a.o AS Y, tc.o AS Z
FROM g x, g a, g yt, g tc, g tf, g zt
WHERE x.p = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' AND x.o = '<http://ontology.campus.example/univ#Student>' AND a.p = '<http://ontology.campus.example/univ#advisor>' AND a.s = x.s
  AND yt.p = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' AND yt.o = '<http://ontology.campus.example/univ#Faculty>' AND yt.s = a.o AND tc.p = '<http://ontology.campus.example/univ#takesCourse>' AND tc.s = x.s
  AND tf.p = '<http://ontology.campus.example/univ#teacherOf>' AND tf.s = a.o AND tf.o = tc.o AND zt.p = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' AND zt.o = '<http://ontology.campus.example/univ#Course>' AND zt.s = tc.o
