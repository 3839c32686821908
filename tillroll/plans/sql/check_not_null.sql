SELECT sale_id, timezone('UTC', loaded_at) AS loaded_at, 'sale_id' AS column_name FROM sales_temp WHERE sale_id IS NULL
UNION ALL SELECT sale_id, timezone('UTC', loaded_at), 'product_id' FROM sales_temp WHERE product_id IS NULL
UNION ALL SELECT sale_id, timezone('UTC', loaded_at), 'region' FROM sales_temp WHERE region IS NULL
