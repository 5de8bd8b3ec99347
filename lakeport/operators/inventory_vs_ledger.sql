WITH d AS (SELECT DISTINCT * FROM load_ledger),
p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, schema_name, table_name ORDER BY seq DESC) AS rn
    FROM d WHERE state = 'loaded') WHERE rn = 1),
b AS (
  SELECT schema_name, table_name, max(seq) FILTER (WHERE kind = 'full') AS base_seq
  FROM p GROUP BY schema_name, table_name),
vis AS (
  SELECT p.*, ((b.base_seq IS NULL AND p.kind = 'incremental') OR p.seq = b.base_seq
               OR (p.kind = 'incremental' AND p.seq > b.base_seq)) AS visible
  FROM p JOIN b USING (schema_name, table_name)),
f AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir,
         regexp_extract(path, '([^/]*)$', 1) AS name, length, modification_time
  FROM landed_files),
s AS (
  SELECT p.schema_name, p.table_name, p.run_id, p.n_rows,
         count(f.name) FILTER (WHERE starts_with(f.name, 'part-')) AS n_parts,
         coalesce(bool_or(f.name = '_SUCCESS'), false) AS has_success
  FROM p LEFT JOIN f ON f.dir = p.path
  GROUP BY p.schema_name, p.table_name, p.run_id, p.n_rows)
SELECT schema_name, table_name, run_id, 'no_part_files' AS issue, n_rows FROM s WHERE n_parts = 0 AND n_rows > 0
UNION ALL
SELECT schema_name, table_name, run_id, 'no_success_marker' AS issue, n_rows FROM s WHERE NOT has_success
