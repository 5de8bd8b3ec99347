WITH d AS (SELECT DISTINCT * FROM load_ledger),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, schema_name, table_name ORDER BY seq DESC) AS rn
    FROM d) WHERE rn = 1),
m AS (SELECT run_id, arg_max(mapping_id, seq) AS mapping_id FROM d GROUP BY run_id),
fin AS (SELECT run_id, bool_and(state IN ('loaded', 'errored')) AS finished FROM last GROUP BY run_id)
SELECT run_id, mapping_id, finished,
       CASE WHEN finished THEN 'reload-target' ELSE 'resume-processing' END AS next_start
FROM fin JOIN m USING (run_id)
