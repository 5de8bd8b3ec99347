WITH c AS (
SELECT batch_id, line_no,
  CASE WHEN regexp_full_match(trim(f1), '[+-]?[0-9]+') THEN TRY_CAST(trim(f1) AS INTEGER) END AS EMPID,
  CASE WHEN length(f2) <= 50 THEN f2 END AS NAME,
  CASE WHEN regexp_full_match(trim(f3), '[+-]?[0-9]+') THEN TRY_CAST(trim(f3) AS INTEGER) END AS AGE,
  CASE WHEN length(f4) <= 10 THEN f4 END AS GENDER,
  CASE WHEN length(f5) <= 50 THEN f5 END AS LOCATION,
  CASE WHEN regexp_full_match(f6, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f6 AS DATE) END AS DATE,
  CASE WHEN regexp_full_match(f7, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,3})?')
       THEN TRY_CAST(replace(f7, 'T', ' ') AS TIMESTAMP) END AS SRC_DTS,
  f1, f2, f3, f4, f5, f6, f7
FROM src_text)
SELECT batch_id, line_no, EMPID, NAME, AGE, GENDER, LOCATION, DATE, SRC_DTS,
       CASE WHEN f1 IS NOT NULL AND EMPID IS NULL THEN 'EMPID'
            WHEN f2 IS NOT NULL AND NAME IS NULL THEN 'NAME'
            WHEN f3 IS NOT NULL AND AGE IS NULL THEN 'AGE'
            WHEN f4 IS NOT NULL AND GENDER IS NULL THEN 'GENDER'
            WHEN f5 IS NOT NULL AND LOCATION IS NULL THEN 'LOCATION'
            WHEN f6 IS NOT NULL AND DATE IS NULL THEN 'DATE'
            WHEN f7 IS NOT NULL AND SRC_DTS IS NULL THEN 'SRC_DTS' END AS reject_reason
FROM c
