SELECT empid, name, age, gender, location, hire_date, src_dts, CAST(sum(tag) AS BIGINT) AS delta
FROM (SELECT *, 1 AS tag FROM raw_src UNION ALL SELECT *, -1 AS tag FROM landed_src)
GROUP BY empid, name, age, gender, location, hire_date, src_dts HAVING sum(tag) <> 0
