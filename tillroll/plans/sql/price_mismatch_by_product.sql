SELECT product_id, count(*) AS n_rows,
       count(*) FILTER (WHERE sale_amount <> catalog_amount) AS n_mismatch,
       CAST(count(*) FILTER (WHERE sale_amount <> catalog_amount) AS DOUBLE) / count(*) AS mismatch_share,
       max(CASE WHEN catalog_amount <> 0 THEN CAST(sale_amount AS DOUBLE) / catalog_amount END) AS max_ratio
FROM (
  SELECT s.product_id, s.sale_amount, CAST(round(p.product_price * s.quantity) AS BIGINT) AS catalog_amount
  FROM sales_temp s JOIN products p ON s.product_id = p.product_id
  WHERE s.quantity IS NOT NULL AND s.sale_amount IS NOT NULL
) x
GROUP BY product_id
