SELECT empid, count(*) AS n_rows, count(*) / (SELECT count(*) FROM raw_src) AS share
FROM raw_src WHERE empid IS NOT NULL GROUP BY empid
HAVING count(*) / (SELECT count(*) FROM raw_src) >= 0.01
