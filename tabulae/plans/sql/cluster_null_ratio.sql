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
), sets AS (
  SELECT s, list_sort(list(DISTINCT p)) AS props FROM g GROUP BY s
), hist AS (
  SELECT props, count(*) AS exact_count FROM sets GROUP BY props
), contain AS (
  SELECT a.props, a.exact_count, sum(b.exact_count) AS contained_count
  FROM hist a JOIN hist b ON list_has_all(b.props, a.props)
  GROUP BY a.props, a.exact_count
), total AS (
  SELECT coalesce(sum(contained_count), 0) AS total FROM contain
), clusters AS (
  SELECT CAST(row_number() OVER (ORDER BY c.contained_count DESC, array_to_string(c.props, ' ')) AS INTEGER) AS rank,
         c.props, 100.0 * c.contained_count / total.total AS support
  FROM contain c, total
  WHERE len(c.props) > 1 AND 100 * c.contained_count > 1 * total.total
), usage AS (
  SELECT p, count(*) AS usage FROM t GROUP BY p
), members AS (
  SELECT rank, props, unnest(props) AS p FROM clusters
), owners AS (
  SELECT p, count(*) AS n_clusters FROM members GROUP BY p
), isolated AS (
  SELECT m.rank, m.props FROM members m JOIN owners o USING (p)
  GROUP BY m.rank, m.props HAVING max(o.n_clusters) = 1
), residual AS (
  SELECT * FROM clusters WHERE rank NOT IN (SELECT rank FROM isolated)
), residual_members AS (
  SELECT rank, unnest(props) AS p FROM residual
), disjoint AS (
  SELECT rank, list_sort(list(p)) AS props FROM (
    SELECT rank, p, min(rank) OVER (PARTITION BY p) AS owner FROM residual_members
  ) WHERE rank = owner GROUP BY rank
), st AS (
  SELECT m.props, count(*) AS n, max(u.usage) AS top, sum(u.usage) AS su FROM members m JOIN usage u USING (p) GROUP BY m.props
)
SELECT array_to_string(props, ' ') AS props, CAST(n * top - su AS DOUBLE) / CAST((n + 1) * top AS DOUBLE) AS null_ratio FROM st
