SELECT sale_id, customer_id, product_id, quantity, sale_date, sale_amount, region,
       timezone('UTC', loaded_at) AS loaded_at
FROM sales_temp
