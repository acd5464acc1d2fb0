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
), preds AS (
  SELECT DISTINCT p FROM g
), bases AS (
  SELECT p, regexp_replace(regexp_replace(p, '^<(.*)>$', '\1'), '[^A-Za-z0-9_]', '_', 'g') AS base FROM preds
), names AS (
  SELECT p, CASE WHEN count(*) OVER (PARTITION BY lower(base)) > 1 OR lower(base) = 's'
                 THEN base || '_' || substr(md5(p), 1, 8) ELSE base END AS column_name
  FROM bases
), candidates AS (
  SELECT 1 AS grp, 0 AS sort_rank, p AS sort_text, 'unclustered' AS origin, [p] AS props
  FROM preds WHERE p NOT IN (SELECT p FROM members)
  UNION ALL
  SELECT 2, 0, array_to_string(props, ' '), 'isolated', props FROM isolated
  UNION ALL
  SELECT 3, rank, '', 'greedy', props FROM disjoint
), positioned AS (
  SELECT CAST(row_number() OVER (ORDER BY grp, sort_rank, sort_text) AS INTEGER) AS position,
         CASE WHEN len(props) = 1 THEN 'binary' ELSE 'nary' END AS kind, origin, props
  FROM candidates
), layout AS (
  SELECT position,
         CASE WHEN kind = 'binary' THEN 'vp_' || n.column_name
              ELSE 'pt_' || CAST(row_number() OVER (PARTITION BY kind ORDER BY position) - 1 AS VARCHAR) END AS table_name,
         kind, origin, props
  FROM positioned LEFT JOIN names n ON positioned.kind = 'binary' AND n.p = positioned.props[1]
), iris AS (
  SELECT DISTINCT p, regexp_replace(p, '^<(.*)>$', '\1') AS iri FROM g
), chosen AS (
  SELECT i.p, arg_min(n.priority, n.priority) AS priority, arg_min(n.prefix, n.priority) AS prefix
  FROM iris i JOIN namespaces n ON contains(i.iri, n.namespace) GROUP BY i.p
), placed AS (SELECT unnest(props) AS p FROM layout WHERE kind = 'binary'
), folder AS (
  SELECT i.p, coalesce(c.prefix, '') || '_' ||
    CASE WHEN contains(i.iri, '#') THEN regexp_extract(i.iri, '#([^#]*)$', 1)
         WHEN contains(i.iri, '/') THEN regexp_extract(i.iri, '/([^/]*)$', 1) ELSE i.iri END AS table_name
  FROM iris i LEFT JOIN chosen c USING (p) WHERE i.p IN (SELECT p FROM placed)
)
SELECT folder.table_name, t.s, t.o FROM t JOIN folder USING (p)
