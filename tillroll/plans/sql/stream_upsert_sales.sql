SELECT DISTINCT sale_id, customer_id, product_id, quantity, sale_date, sale_amount, region,
       timezone('UTC', loaded_at) AS loaded_at
FROM (
  SELECT *, max(loaded_at) OVER (PARTITION BY sale_id) AS latest_load FROM sales_temp
) s
WHERE loaded_at = latest_load
