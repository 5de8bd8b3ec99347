SELECT 1 AS step_no, * FROM part
UNION ALL SELECT 2, * FROM part UNION ALL SELECT 2, * FROM part
UNION ALL SELECT 3, * FROM part
