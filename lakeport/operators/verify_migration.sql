WITH g AS (
  SELECT count(*) FILTER (WHERE tag = 1) AS s, count(*) FILTER (WHERE tag = -1) AS l
  FROM (SELECT *, 1 AS tag FROM raw_src UNION ALL SELECT *, -1 AS tag FROM landed_src)
  GROUP BY empid, name, age, gender, location, hire_date, src_dts)
SELECT 'raw_src' AS table_name, CAST(sum(s) AS BIGINT) AS source_rows, CAST(sum(l) AS BIGINT) AS landed_rows,
       CAST(sum(greatest(s - l, 0)) AS BIGINT) AS missing_rows, CAST(sum(greatest(l - s, 0)) AS BIGINT) AS extra_rows,
       sum(greatest(s - l, 0)) = 0 AND sum(greatest(l - s, 0)) = 0 AS verified
FROM g
