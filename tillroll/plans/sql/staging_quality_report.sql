WITH s AS (SELECT * FROM sales_temp),
eight AS (SELECT DISTINCT sale_id, customer_id, product_id, quantity, sale_date, sale_amount, region, loaded_at FROM s),
seven AS (SELECT DISTINCT sale_id, customer_id, product_id, quantity, sale_date, sale_amount, region FROM s)
SELECT 'rows' AS metric, (SELECT count(*) FROM s) AS value
UNION ALL SELECT 'sale_ids', (SELECT count(DISTINCT sale_id) FROM s)
UNION ALL SELECT 'exact_repeats', (SELECT count(*) FROM s) - (SELECT count(*) FROM eight)
UNION ALL SELECT 'resent_rows', (SELECT count(*) FROM eight) - (SELECT count(*) FROM seven)
UNION ALL SELECT 'conflicting_sale_ids', (SELECT count(*) FROM (SELECT sale_id FROM seven GROUP BY sale_id HAVING count(*) > 1) c)
UNION ALL SELECT 'null_customer_id', (SELECT count(*) FROM s WHERE customer_id IS NULL)
UNION ALL SELECT 'null_product_id', (SELECT count(*) FROM s WHERE product_id IS NULL)
UNION ALL SELECT 'null_quantity', (SELECT count(*) FROM s WHERE quantity IS NULL)
UNION ALL SELECT 'null_sale_date', (SELECT count(*) FROM s WHERE sale_date IS NULL)
UNION ALL SELECT 'null_sale_amount', (SELECT count(*) FROM s WHERE sale_amount IS NULL)
UNION ALL SELECT 'null_region', (SELECT count(*) FROM s WHERE region IS NULL)
UNION ALL SELECT 'zero_quantity', (SELECT count(*) FROM s WHERE quantity = 0)
UNION ALL SELECT 'negative_quantity', (SELECT count(*) FROM s WHERE quantity < 0)
UNION ALL SELECT 'negative_amount', (SELECT count(*) FROM s WHERE sale_amount < 0)
UNION ALL SELECT 'unknown_product', (SELECT count(*) FROM s WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products))
UNION ALL SELECT 'region_too_long', (SELECT count(*) FROM s WHERE length(rtrim(region)) > 5)
UNION ALL SELECT 'date_out_of_range', (SELECT count(*) FROM s WHERE sale_date < DATE '2023-01-01' OR sale_date > DATE '2024-07-31')
UNION ALL SELECT 'price_above_1000', (SELECT count(*) FROM s WHERE quantity <> 0 AND CAST(sale_amount AS DOUBLE) / quantity > 1000)
