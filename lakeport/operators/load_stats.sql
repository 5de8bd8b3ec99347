WITH d AS (SELECT DISTINCT * FROM load_ledger),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, schema_name, table_name ORDER BY seq DESC) AS rn
    FROM d) WHERE rn = 1),
runs AS (
  SELECT run_id, min(run_started_at) AS started_at, max(recorded_at) AS ended_at,
         arg_max(mapping_id, seq) AS mapping_id
  FROM d GROUP BY run_id),
agg AS (
  SELECT run_id, count(*) AS tables_selected,
         count(*) FILTER (WHERE state = 'loaded') AS tables_loaded,
         count(*) FILTER (WHERE state = 'loading') AS tables_loading,
         count(*) FILTER (WHERE state = 'queued') AS tables_queued,
         count(*) FILTER (WHERE state = 'errored') AS tables_errored,
         CAST(coalesce(sum(CASE WHEN state = 'loaded' THEN coalesce(n_rows, 0) END), 0) AS BIGINT) AS n_rows
  FROM last GROUP BY run_id)
SELECT runs.run_id, runs.mapping_id, tables_selected, tables_loaded, tables_loading, tables_queued,
       tables_errored, n_rows, started_at, ended_at,
       date_diff('microsecond', started_at, ended_at) / 1e6 AS elapsed_seconds,
       CAST(100.0 AS DOUBLE) * tables_loaded / tables_selected AS progress_pct,
       tables_loaded = tables_selected AS succeeded
FROM agg JOIN runs USING (run_id)
