SELECT o_orderstatus, count(*) AS n_rows,
       CAST(sum(CAST(round(o_totalprice * 100) AS BIGINT)) AS BIGINT) AS total_cents,
       max(o_orderdate) AS last_order
FROM orders GROUP BY o_orderstatus
