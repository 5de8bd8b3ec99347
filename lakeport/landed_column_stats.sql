SELECT 'empid' AS column_name, count(empid) AS n_values, count(*) - count(empid) AS n_nulls,
       CAST(min(empid) AS VARCHAR) AS min_value,
       CAST(max(empid) AS VARCHAR) AS max_value
FROM raw_src
UNION ALL
SELECT 'name' AS column_name, count(name) AS n_values, count(*) - count(name) AS n_nulls,
       CAST(min(name) AS VARCHAR) AS min_value,
       CAST(max(name) AS VARCHAR) AS max_value
FROM raw_src
UNION ALL
SELECT 'age' AS column_name, count(age) AS n_values, count(*) - count(age) AS n_nulls,
       CAST(min(age) AS VARCHAR) AS min_value,
       CAST(max(age) AS VARCHAR) AS max_value
FROM raw_src
UNION ALL
SELECT 'gender' AS column_name, count(gender) AS n_values, count(*) - count(gender) AS n_nulls,
       CAST(min(gender) AS VARCHAR) AS min_value,
       CAST(max(gender) AS VARCHAR) AS max_value
FROM raw_src
UNION ALL
SELECT 'location' AS column_name, count(location) AS n_values, count(*) - count(location) AS n_nulls,
       CAST(min(location) AS VARCHAR) AS min_value,
       CAST(max(location) AS VARCHAR) AS max_value
FROM raw_src
UNION ALL
SELECT 'hire_date' AS column_name, count(hire_date) AS n_values, count(*) - count(hire_date) AS n_nulls,
       strftime(min(hire_date), '%Y-%m-%d') AS min_value,
       strftime(max(hire_date), '%Y-%m-%d') AS max_value
FROM raw_src
UNION ALL
SELECT 'src_dts' AS column_name, count(src_dts) AS n_values, count(*) - count(src_dts) AS n_nulls,
       CASE WHEN min(src_dts) IS NULL THEN NULL
            WHEN microsecond(min(src_dts)) % 1000000 = 0 THEN strftime(min(src_dts), '%Y-%m-%d %H:%M:%S')
            ELSE strftime(min(src_dts), '%Y-%m-%d %H:%M:%S') || '.' || rtrim(lpad(CAST(microsecond(min(src_dts)) % 1000000 AS VARCHAR), 6, '0'), '0') END AS min_value,
       CASE WHEN max(src_dts) IS NULL THEN NULL
            WHEN microsecond(max(src_dts)) % 1000000 = 0 THEN strftime(max(src_dts), '%Y-%m-%d %H:%M:%S')
            ELSE strftime(max(src_dts), '%Y-%m-%d %H:%M:%S') || '.' || rtrim(lpad(CAST(microsecond(max(src_dts)) % 1000000 AS VARCHAR), 6, '0'), '0') END AS max_value
FROM raw_src
