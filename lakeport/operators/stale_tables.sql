WITH d AS (SELECT DISTINCT * FROM load_ledger WHERE state = 'loaded'),
t AS (
  SELECT * FROM (
    SELECT schema_name, table_name, recorded_at AS last_loaded_at, run_id AS last_run_id,
           row_number() OVER (PARTITION BY schema_name, table_name ORDER BY recorded_at DESC, seq DESC) AS rn
    FROM d) WHERE rn = 1)
SELECT schema_name, table_name, last_loaded_at, last_run_id,
       CAST(floor(date_diff('microsecond', last_loaded_at, TIMESTAMP '2027-01-01 00:00:00') / 86400000000.0) AS BIGINT)
         AS days_since
FROM t WHERE last_loaded_at < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 30 DAY
