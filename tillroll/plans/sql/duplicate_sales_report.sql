SELECT sale_id, customer_id, product_id, quantity, sale_date, sale_amount, region,
       count(*) AS copies, timezone('UTC', min(loaded_at)) AS first_loaded_at,
       timezone('UTC', max(loaded_at)) AS last_loaded_at
FROM sales_temp
GROUP BY sale_id, customer_id, product_id, quantity, sale_date, sale_amount, region
HAVING count(*) > 1
