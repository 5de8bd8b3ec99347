SELECT 'nation' AS table_name, count(*) AS n_rows FROM nation
UNION ALL SELECT 'part', count(*) FROM part
