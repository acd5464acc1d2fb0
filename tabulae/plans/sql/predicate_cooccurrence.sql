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
), sp AS (SELECT DISTINCT s, p FROM g
), n AS (SELECT p, count(*) AS n FROM sp GROUP BY p
), pairs AS (SELECT a.p AS p1, b.p AS p2, count(*) AS n_subjects FROM sp a JOIN sp b ON a.s = b.s AND a.p < b.p GROUP BY a.p, b.p)
SELECT p1, p2, n_subjects, n_subjects / (n1.n + n2.n - n_subjects) AS jaccard
FROM pairs JOIN n n1 ON n1.p = p1 JOIN n n2 ON n2.p = p2
