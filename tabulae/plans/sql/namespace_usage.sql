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
), iris AS (
  SELECT DISTINCT p, regexp_replace(p, '^<(.*)>$', '\1') AS iri FROM g
), chosen AS (
  SELECT i.p, arg_min(n.priority, n.priority) AS priority, arg_min(n.prefix, n.priority) AS prefix
  FROM iris i JOIN namespaces n ON contains(i.iri, n.namespace) GROUP BY i.p
), usage AS (SELECT p, count(*) AS usage FROM t GROUP BY p
), assigned AS (SELECT i.p, c.priority, u.usage FROM iris i LEFT JOIN chosen c USING (p) JOIN usage u USING (p)
), per AS (SELECT priority, count(*) AS n_predicates, sum(usage) AS n_triples FROM assigned GROUP BY priority)
SELECT n.priority, n.prefix, n.namespace, coalesce(per.n_predicates, 0) AS n_predicates, CAST(coalesce(per.n_triples, 0) AS BIGINT) AS n_triples
FROM namespaces n LEFT JOIN per ON per.priority = n.priority
UNION ALL
SELECT NULL, NULL, NULL, n_predicates, CAST(n_triples AS BIGINT) FROM per WHERE priority IS NULL
