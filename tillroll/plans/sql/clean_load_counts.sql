WITH s AS (
  SELECT *, COALESCE(length(rtrim(region)) > 5, false) AS quarantined FROM sales_temp
), latest AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY sale_id) AS latest_load FROM s WHERE NOT quarantined
), c AS (
  SELECT * FROM __clean_rows__ x
)
SELECT 'read' AS metric, count(*) AS value FROM s
UNION ALL SELECT 'quarantined', count(*) FILTER (WHERE quarantined) FROM s
UNION ALL SELECT 'superseded', count(*) FILTER (WHERE loaded_at < latest_load) FROM latest
UNION ALL SELECT 'repeats_removed',
  (SELECT count(*) FROM latest WHERE loaded_at = latest_load)
  - (SELECT count(*) FROM (SELECT DISTINCT sale_id, customer_id, product_id, quantity, sale_date, sale_amount, region
                           FROM latest WHERE loaded_at = latest_load) d)
UNION ALL SELECT 'outliers_replaced', count(*) FILTER (WHERE reason = 'outlier') FROM c
UNION ALL SELECT 'amounts_imputed', count(*) FILTER (WHERE after_outlier IS NULL) FROM c
UNION ALL SELECT 'written', count(*) FROM c
