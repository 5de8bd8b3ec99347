SELECT min(empid) AS min_empid, max(empid) AS max_empid, count(*) AS n_rows,
       count(*) - count(empid) AS n_null FROM raw_src
