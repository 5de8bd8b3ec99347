WITH b AS (
  SELECT object_id, schema_name, table_name,
         lower(trim(schema_name)) || '/' || lower(trim(table_name)) AS landing_key
  FROM catalog_tables WHERE table_type = 'BASE TABLE'),
g AS (SELECT landing_key, count(*) AS n_objects FROM b GROUP BY landing_key HAVING count(*) >= 2)
SELECT b.object_id, b.schema_name, b.table_name, b.landing_key, g.n_objects FROM b JOIN g USING (landing_key)
