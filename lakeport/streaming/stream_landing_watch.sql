WITH m AS (
  SELECT regexp_extract(path, '^file:///lake/landing/([^/]+)/([^/]+)/run=[^/]+/(part-[^/]*)$', 1) AS schema_name,
         regexp_extract(path, '^file:///lake/landing/([^/]+)/([^/]+)/run=[^/]+/(part-[^/]*)$', 2) AS table_name,
         regexp_extract(path, '^file:///lake/landing/([^/]+)/([^/]+)/run=[^/]+/(part-[^/]*)$', 3) AS name,
         length
  FROM landed_files)
SELECT schema_name, table_name, count(*) AS n_files, CAST(sum(length) AS BIGINT) AS bytes
FROM m WHERE name <> '' GROUP BY schema_name, table_name
