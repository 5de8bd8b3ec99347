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
m AS (
  SELECT CAST(date_trunc('month', f.modification_time) AS DATE) AS month, count(*) AS n_files,
         CAST(sum(f.length) AS BIGINT) AS bytes_added
  FROM p JOIN f ON f.dir = p.path AND starts_with(f.name, 'part-')
  GROUP BY 1)
SELECT month, n_files, bytes_added,
       CAST(sum(bytes_added) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cumulative_bytes
FROM m
