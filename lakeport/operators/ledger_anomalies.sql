WITH d AS (SELECT DISTINCT * FROM load_ledger),
rep AS (SELECT seq, 'repeated' AS issue, count(*) AS n_copies FROM load_ledger GROUP BY seq HAVING count(*) > 1),
late AS (
  SELECT seq, 'late' AS issue, CAST(NULL AS BIGINT) AS n_copies FROM (
    SELECT seq, recorded_at,
           max(recorded_at) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM d) WHERE recorded_at < prior),
lwl AS (
  SELECT l.seq, 'loaded_without_loading' AS issue, CAST(NULL AS BIGINT) AS n_copies FROM d l
  WHERE l.state = 'loaded' AND NOT EXISTS (
    SELECT 1 FROM d x WHERE x.run_id = l.run_id AND x.schema_name = l.schema_name
      AND x.table_name = l.table_name AND x.state = 'loading' AND x.seq < l.seq)),
lwr AS (
  SELECT seq, 'loaded_without_rows' AS issue, CAST(NULL AS BIGINT) AS n_copies
  FROM d WHERE state = 'loaded' AND n_rows IS NULL)
SELECT * FROM rep UNION SELECT * FROM late UNION SELECT * FROM lwl UNION SELECT * FROM lwr
