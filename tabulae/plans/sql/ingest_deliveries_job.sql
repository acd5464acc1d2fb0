WITH lines AS (
  SELECT DISTINCT delivery_id, line_no, line FROM nt_lines
), cls AS (
  SELECT delivery_id, line_no,
    CASE WHEN regexp_extract(line, '^\s*(<[^>]*>|_:\S+)\s+(<[^>]*>)\s+(<[^>]*>|_:\S*[^\s.]|"[^"\\]*(?:\\.[^"\\]*)*"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?)\s*\.?\s*(?:#.*)?$', 1) <> '' THEN 'triple'
         WHEN regexp_matches(line, '^\s*(#.*)?$') THEN 'skipped' ELSE 'malformed' END AS status
  FROM lines
), c AS (
  SELECT delivery_id, count(*) AS lines_received, count(*) FILTER (WHERE status = 'triple') AS n_triples,
         count(*) FILTER (WHERE status = 'skipped') AS n_skipped, count(*) FILTER (WHERE status = 'malformed') AS n_malformed
  FROM cls GROUP BY delivery_id
)
SELECT d.delivery_id, d.file, coalesce(c.lines_received, 0) AS lines_received, d.declared_lines,
       coalesce(c.n_triples, 0) AS n_triples, coalesce(c.n_skipped, 0) AS n_skipped, coalesce(c.n_malformed, 0) AS n_malformed,
       CASE WHEN coalesce(c.lines_received, 0) = 0 THEN 'missing' WHEN d.declared_lines IS NULL THEN 'count_unknown'
            WHEN c.lines_received < d.declared_lines THEN 'short' WHEN c.lines_received > d.declared_lines THEN 'long' ELSE 'ok' END AS status
FROM nt_deliveries d LEFT JOIN c USING (delivery_id)
