WITH d AS (SELECT DISTINCT * FROM load_ledger),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, schema_name, table_name ORDER BY seq DESC) AS rn
    FROM d) WHERE rn = 1),
done AS (SELECT * FROM last WHERE state = 'loaded'),
lo AS (
  SELECT d.run_id, d.schema_name, d.table_name, arg_max(d.recorded_at, d.seq) AS loading_at
  FROM d JOIN done USING (run_id, schema_name, table_name)
  WHERE d.state = 'loading' AND d.seq < done.seq
  GROUP BY d.run_id, d.schema_name, d.table_name)
SELECT done.run_id, done.schema_name, done.table_name, lo.loading_at, done.recorded_at AS loaded_at,
       date_diff('microsecond', lo.loading_at, done.recorded_at) / 1e6 AS seconds, done.n_rows,
       CASE WHEN date_diff('microsecond', lo.loading_at, done.recorded_at) > 0
            THEN done.n_rows / (date_diff('microsecond', lo.loading_at, done.recorded_at) / 1e6) END
         AS rows_per_second
FROM done LEFT JOIN lo USING (run_id, schema_name, table_name)
