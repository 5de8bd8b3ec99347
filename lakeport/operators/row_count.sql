SELECT 'raw_src' AS table_name, count(*) AS n_rows FROM raw_src
UNION ALL SELECT 'landed_src', count(*) FROM landed_src
UNION ALL SELECT 'src_text', count(*) FROM src_text
UNION ALL SELECT 'load_ledger', count(*) FROM load_ledger
UNION ALL SELECT 'landed_files', count(*) FROM landed_files
