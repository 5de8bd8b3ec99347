WITH d AS (SELECT DISTINCT * FROM load_ledger),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, schema_name, table_name ORDER BY seq DESC) AS rn
    FROM d) WHERE rn = 1),
lr AS (SELECT mapping_id, arg_max(run_id, seq) AS last_run_id FROM d GROUP BY mapping_id),
fin AS (SELECT run_id, bool_and(state IN ('loaded', 'errored')) AS finished FROM last GROUP BY run_id),
m AS (SELECT DISTINCT mapping_id FROM selection_rules)
SELECT m.mapping_id, lr.last_run_id,
       CASE WHEN lr.last_run_id IS NULL THEN 'start-replication'
            WHEN fin.finished THEN 'reload-target' ELSE 'resume-processing' END AS next_start
FROM m LEFT JOIN lr USING (mapping_id) LEFT JOIN fin ON fin.run_id = lr.last_run_id
