-- Staging rows the repair works on: quarantine removed, each sale_id at its latest load,
-- rows equal in the seven sale columns once.
SELECT sale_id, customer_id, product_id, quantity, sale_date, sale_amount, region, loaded_at
FROM (
  SELECT DISTINCT sale_id, customer_id, product_id, quantity, sale_date, sale_amount, region, loaded_at,
         max(loaded_at) OVER (PARTITION BY sale_id) AS latest_load
  FROM sales_temp
  WHERE region IS NULL OR length(rtrim(region)) <= 5
) kept
WHERE loaded_at = latest_load
