WITH loads AS (
  SELECT schema_name, table_name, n_rows, row_number() OVER (PARTITION BY schema_name, table_name ORDER BY seq) AS no
  FROM (SELECT schema_name, table_name, run_id, max(seq) AS seq, arg_max(n_rows, seq) AS n_rows, arg_max(kind, seq) AS kind
        FROM load_ledger WHERE state = 'loaded' GROUP BY ALL)
  WHERE kind = 'full' AND n_rows IS NOT NULL),
sums AS (
  SELECT schema_name, table_name, count(*) AS n, arg_max(n_rows, no) AS last_n,
         sum(n_rows)::DOUBLE AS y, sum(no)::DOUBLE AS x, sum(no * n_rows)::DOUBLE AS xy, sum(no * no)::DOUBLE AS xx
  FROM loads GROUP BY ALL)
SELECT schema_name, table_name, n AS n_loads, last_n AS last_n_rows,
       greatest(0, CASE WHEN n = 1 THEN last_n
         ELSE (y / n) + ((n * xy - x * y) / (n * xx - x * x)) * (n + 1 - x / n) END)::DOUBLE AS next_n_rows
FROM sums
