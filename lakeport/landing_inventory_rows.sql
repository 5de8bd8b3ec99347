SELECT CAST(ceil(count(*) / 4000.0) AS BIGINT) AS n_files, count(*) AS n_rows FROM orders
