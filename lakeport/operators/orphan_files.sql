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
dirs AS (SELECT DISTINCT path AS dir FROM p WHERE path IS NOT NULL),
c AS (
  SELECT path, length, regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir,
         regexp_extract(path, '^(.*/run=[^/]*)/', 1) AS run_dir
  FROM landed_files
  WHERE NOT (length = 0 AND ends_with(path, '/'))
    AND NOT starts_with(path, 'file:///lake/landing/_ledger/'))
SELECT path, length,
       CASE WHEN contains(path, '/_temporary/') THEN 'temporary'
            WHEN run_dir <> '' AND run_dir NOT IN (SELECT dir FROM dirs) THEN 'unpublished_run'
            ELSE 'stray' END AS reason
FROM c WHERE dir NOT IN (SELECT dir FROM dirs)
