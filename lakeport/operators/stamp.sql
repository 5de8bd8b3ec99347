SELECT *, TIMESTAMP '2023-06-16 00:00:00' AS SRC_DTS FROM customer
