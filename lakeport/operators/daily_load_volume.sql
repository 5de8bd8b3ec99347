SELECT CAST(recorded_at AS DATE) AS load_date, format, count(*) AS n_loads,
       CAST(sum(coalesce(n_rows, 0)) AS BIGINT) AS n_rows
FROM (SELECT DISTINCT * FROM load_ledger) WHERE state = 'loaded'
GROUP BY CAST(recorded_at AS DATE), format
