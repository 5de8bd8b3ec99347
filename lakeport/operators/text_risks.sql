SELECT 'name' AS column_name,
       count(*) FILTER (WHERE name = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(name, '^[ \t]|[ \t]$')) AS n_edge_space,
       count(*) FILTER (WHERE regexp_matches(name, '[\r\n]')) AS n_line_break,
       count(*) FILTER (WHERE contains(name, '"')) AS n_quote,
       count(*) FILTER (WHERE contains(name, ',')) AS n_comma,
       count(*) FILTER (WHERE name IN ('NULL', 'null', '\N')) AS n_null_word,
       count(*) FILTER (WHERE regexp_matches(name, '[^\x00-\x7F]')) AS n_non_ascii
FROM raw_src WHERE name IS NOT NULL
UNION ALL
SELECT 'gender' AS column_name,
       count(*) FILTER (WHERE gender = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(gender, '^[ \t]|[ \t]$')) AS n_edge_space,
       count(*) FILTER (WHERE regexp_matches(gender, '[\r\n]')) AS n_line_break,
       count(*) FILTER (WHERE contains(gender, '"')) AS n_quote,
       count(*) FILTER (WHERE contains(gender, ',')) AS n_comma,
       count(*) FILTER (WHERE gender IN ('NULL', 'null', '\N')) AS n_null_word,
       count(*) FILTER (WHERE regexp_matches(gender, '[^\x00-\x7F]')) AS n_non_ascii
FROM raw_src WHERE gender IS NOT NULL
UNION ALL
SELECT 'location' AS column_name,
       count(*) FILTER (WHERE location = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(location, '^[ \t]|[ \t]$')) AS n_edge_space,
       count(*) FILTER (WHERE regexp_matches(location, '[\r\n]')) AS n_line_break,
       count(*) FILTER (WHERE contains(location, '"')) AS n_quote,
       count(*) FILTER (WHERE contains(location, ',')) AS n_comma,
       count(*) FILTER (WHERE location IN ('NULL', 'null', '\N')) AS n_null_word,
       count(*) FILTER (WHERE regexp_matches(location, '[^\x00-\x7F]')) AS n_non_ascii
FROM raw_src WHERE location IS NOT NULL
