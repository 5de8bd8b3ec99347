WITH d AS (SELECT DISTINCT * FROM load_ledger),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, schema_name, table_name ORDER BY seq DESC) AS rn
    FROM d) WHERE rn = 1),
stopped AS (SELECT run_id FROM last GROUP BY run_id HAVING bool_or(state IN ('queued', 'loading')))
SELECT run_id, schema_name, table_name, state AS last_state
FROM last WHERE state <> 'loaded' AND run_id IN (SELECT run_id FROM stopped)
