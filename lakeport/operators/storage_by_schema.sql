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
j AS (SELECT p.schema_name, p.format, f.length FROM p JOIN f ON f.dir = p.path AND starts_with(f.name, 'part-'))
SELECT 'schema_format' AS level, schema_name, format, count(*) AS n_files, CAST(sum(length) AS BIGINT) AS bytes
FROM j GROUP BY schema_name, format
UNION ALL
SELECT 'schema', schema_name, NULL, count(*), CAST(sum(length) AS BIGINT) FROM j GROUP BY schema_name
UNION ALL
SELECT 'total', NULL, NULL, count(*), CAST(coalesce(sum(length), 0) AS BIGINT) FROM j
