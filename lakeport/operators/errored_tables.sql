WITH d AS (SELECT DISTINCT * FROM load_ledger),
e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY schema_name, table_name ORDER BY seq DESC) AS rn,
           count(*) OVER (PARTITION BY schema_name, table_name) AS n_errors
    FROM d WHERE state = 'errored') WHERE rn = 1),
l AS (
  SELECT * FROM (
    SELECT schema_name, table_name, state,
           row_number() OVER (PARTITION BY schema_name, table_name ORDER BY seq DESC) AS rn
    FROM d) WHERE rn = 1)
SELECT e.schema_name, e.table_name, e.n_errors, e.run_id AS last_run_id, e.error AS last_error,
       e.recorded_at AS last_errored_at, l.state = 'errored' AS failing_now
FROM e JOIN l USING (schema_name, table_name)
