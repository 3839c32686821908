-- Distinct seven-column sale records, each with its first arrival time.
SELECT sale_id, customer_id, product_id, quantity, sale_date, sale_amount, region,
       timezone('UTC', min(loaded_at)) AS first_loaded_at
FROM sales_temp
GROUP BY sale_id, customer_id, product_id, quantity, sale_date, sale_amount, region
