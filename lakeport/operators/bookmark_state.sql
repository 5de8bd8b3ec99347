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
  FROM p JOIN b USING (schema_name, table_name))
SELECT schema_name, table_name,
       arg_max(bookmark, seq) FILTER (WHERE kind = 'incremental' AND bookmark IS NOT NULL) AS bookmark
FROM vis WHERE visible GROUP BY schema_name, table_name
