WITH b AS (SELECT CAST(min(empid) AS BIGINT) AS lo, CAST(max(empid) AS BIGINT) AS hi, count(*) AS total FROM raw_src),
k AS (
  SELECT CAST(floor((CAST(r.empid AS BIGINT) - b.lo) * 16 / (b.hi - b.lo + 1)) AS INTEGER) AS bucket
  FROM raw_src r, b),
c AS (SELECT bucket, count(*) AS n FROM k GROUP BY bucket),
all_b AS (SELECT CAST(range AS INTEGER) AS bucket FROM range(16))
SELECT all_b.bucket, coalesce(c.n, 0) AS n_rows, coalesce(c.n, 0) / (SELECT total FROM b) AS share
FROM all_b LEFT JOIN c ON c.bucket = all_b.bucket
UNION ALL
SELECT NULL, n, n / (SELECT total FROM b) FROM c WHERE bucket IS NULL
