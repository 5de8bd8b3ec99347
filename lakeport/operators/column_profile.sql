SELECT 'empid' AS column_name, count(*) AS n_rows, count(*) - count(empid) AS n_nulls, count(DISTINCT empid) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM raw_src
UNION ALL
SELECT 'name' AS column_name, count(*) AS n_rows, count(*) - count(name) AS n_nulls, count(DISTINCT name) AS n_distinct, CAST(max(length(name)) AS INTEGER) AS max_length FROM raw_src
UNION ALL
SELECT 'age' AS column_name, count(*) AS n_rows, count(*) - count(age) AS n_nulls, count(DISTINCT age) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM raw_src
UNION ALL
SELECT 'gender' AS column_name, count(*) AS n_rows, count(*) - count(gender) AS n_nulls, count(DISTINCT gender) AS n_distinct, CAST(max(length(gender)) AS INTEGER) AS max_length FROM raw_src
UNION ALL
SELECT 'location' AS column_name, count(*) AS n_rows, count(*) - count(location) AS n_nulls, count(DISTINCT location) AS n_distinct, CAST(max(length(location)) AS INTEGER) AS max_length FROM raw_src
UNION ALL
SELECT 'hire_date' AS column_name, count(*) AS n_rows, count(*) - count(hire_date) AS n_nulls, count(DISTINCT hire_date) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM raw_src
UNION ALL
SELECT 'src_dts' AS column_name, count(*) AS n_rows, count(*) - count(src_dts) AS n_nulls, count(DISTINCT src_dts) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM raw_src
