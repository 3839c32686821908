-- Repair input with its unit price; NULL when quantity is 0 or either side is NULL.
SELECT r.*, CASE WHEN quantity = 0 THEN NULL ELSE CAST(sale_amount AS DOUBLE) / quantity END AS price
FROM __repair_input__ r
