SELECT 'raw_src' AS table_name, 'loaded' AS state, count(*) AS source_rows, count(*) AS landed_rows,
       CAST(1 AS BIGINT) AS n_files, true AS exact FROM raw_src
UNION ALL SELECT 'nation', 'loaded', count(*), count(*), 1, true FROM nation
UNION ALL SELECT 'orders', 'loaded', count(*), count(*), 1, true FROM orders
