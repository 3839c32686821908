SELECT s.sale_id, s.product_id, s.quantity, s.sale_amount,
       CAST(round(p.product_price * s.quantity) AS BIGINT) AS catalog_amount,
       s.sale_amount = CAST(round(p.product_price * s.quantity) AS BIGINT) AS matches
FROM sales_temp s JOIN products p ON s.product_id = p.product_id
WHERE s.quantity IS NOT NULL
