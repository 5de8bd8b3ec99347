WITH d AS (SELECT DISTINCT * FROM load_ledger),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, schema_name, table_name ORDER BY seq DESC) AS rn
    FROM d) WHERE rn = 1),
a AS (
  SELECT run_id, schema_name, table_name, count(*) FILTER (WHERE state = 'loading') AS attempts
  FROM d GROUP BY run_id, schema_name, table_name)
SELECT a.run_id, a.schema_name, a.table_name, a.attempts, last.state AS final_state,
       CASE WHEN last.state = 'loaded' THEN last.n_rows END AS n_rows
FROM a JOIN last USING (run_id, schema_name, table_name)
