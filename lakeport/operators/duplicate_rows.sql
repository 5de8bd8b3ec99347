SELECT empid, name, age, gender, location, hire_date, src_dts, count(*) AS n_copies FROM raw_src
GROUP BY empid, name, age, gender, location, hire_date, src_dts HAVING count(*) >= 2
