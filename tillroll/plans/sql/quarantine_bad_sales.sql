WITH latest AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY sale_id) AS latest_load FROM sales_temp
), conflicts AS (
  SELECT sale_id, latest_load
  FROM (SELECT DISTINCT sale_id, customer_id, product_id, quantity, sale_date, sale_amount, region, latest_load
        FROM latest WHERE loaded_at = latest_load) d
  GROUP BY sale_id, latest_load
  HAVING count(*) > 1
), flagged AS (
  SELECT s.*,
    list_filter([
      CASE WHEN c.sale_id IS NOT NULL THEN 'conflicting_sale_id' END,
      CASE WHEN s.sale_id IS NULL THEN 'null_sale_id' END,
      CASE WHEN length(rtrim(s.region)) > 5 THEN 'region_too_long' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM sales_temp s
  LEFT JOIN conflicts c ON s.sale_id = c.sale_id AND s.loaded_at = c.latest_load
)
SELECT sale_id, customer_id, product_id, quantity, sale_date, sale_amount, region,
       timezone('UTC', loaded_at) AS loaded_at, reasons
FROM flagged WHERE len(reasons) > 0
