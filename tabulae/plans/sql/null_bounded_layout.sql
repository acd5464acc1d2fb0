-- Parse delivered lines: each (delivery_id, line_no) once; t is the bag of
-- parsed triples, g the distinct triples.
WITH RECURSIVE lines AS (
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
), stats AS (
  SELECT m.rank, count(*) AS n, max(u.usage) AS top, sum(u.usage) AS su
  FROM members m JOIN usage u USING (p) GROUP BY m.rank
), iso30 AS (
  SELECT i.rank, i.props FROM isolated i JOIN stats s USING (rank)
  WHERE 100 * (s.n * s.top - s.su) < 30 * (s.n + 1) * s.top
), res30 AS (
  SELECT rank, props FROM clusters WHERE rank NOT IN (SELECT rank FROM iso30)
), items AS (
  SELECT r.rank, CAST(row_number() OVER (ORDER BY r.rank) AS INTEGER) AS k,
         list({'u': u.usage, 'p': x.p} ORDER BY u.usage DESC, x.p DESC) AS items
  FROM res30 r, (SELECT rank, unnest(props) AS p FROM res30) x JOIN usage u ON u.p = x.p
  WHERE x.rank = r.rank GROUP BY r.rank
), fold AS (
  SELECT 0 AS k, CAST([] AS VARCHAR[]) AS placed, CAST([] AS STRUCT(rank INTEGER, props VARCHAR[])[]) AS tables
  UNION ALL
  SELECT step.k, list_concat(step.placed, step.kept), list_append(step.tables, {'rank': step.rank, 'props': list_sort(step.kept)})
  FROM (
    SELECT i.k, i.rank, f.placed, f.tables,
      CASE WHEN len(rem) = 0 THEN CAST([] AS VARCHAR[]) ELSE
        list_transform(rem[1:list_max(list_filter(range(1, len(rem) + 1),
          lambda n: 100 * list_sum(list_transform(rem[1:n], lambda y: rem[1].u - y.u)) <= 30 * (n + 1) * rem[1].u)) ], lambda z: z.p)
      END AS kept
    FROM fold f JOIN (
      SELECT k, rank, items FROM items
    ) i ON i.k = f.k + 1,
    LATERAL (SELECT list_filter(i.items, lambda x: NOT list_contains(f.placed, x.p)) AS rem) l
  ) step
), final AS (
  SELECT placed, tables FROM fold ORDER BY k DESC LIMIT 1
), greedy AS (
  SELECT t.rank, t.props FROM (SELECT unnest(tables) AS t FROM final) WHERE len(t.props) > 0
), candidates AS (
  SELECT 1 AS grp, 0 AS sort_rank, p AS sort_text, 'unclustered' AS origin, [p] AS props
  FROM preds WHERE p NOT IN (SELECT p FROM members)
  UNION ALL
  SELECT 2, 0, array_to_string(props, ' '), 'isolated', props FROM iso30
  UNION ALL
  SELECT 3, rank, '', 'greedy', props FROM greedy
  UNION ALL
  SELECT 4, 0, p, 'evicted', [p] FROM (SELECT DISTINCT unnest(props) AS p FROM res30)
  WHERE p NOT IN (SELECT unnest(placed) FROM final)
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
)
SELECT position, table_name, kind, origin, array_to_string(props, ' ') AS props FROM layout
