SELECT c.object_id, c.schema_name, c.table_name,
       EXISTS (SELECT 1 FROM load_ledger l WHERE l.schema_name = c.schema_name AND l.table_name = c.table_name)
         AS attempted
FROM catalog_tables c
WHERE c.table_type = 'BASE TABLE' AND NOT EXISTS (
  SELECT 1 FROM load_ledger l WHERE l.schema_name = c.schema_name AND l.table_name = c.table_name
    AND l.state = 'loaded')
