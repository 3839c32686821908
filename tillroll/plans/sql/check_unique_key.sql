SELECT sale_id, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM (
  SELECT sale_id, customer_id, product_id, quantity, sale_date, sale_amount, region, count(*) AS copies
  FROM sales_temp
  GROUP BY sale_id, customer_id, product_id, quantity, sale_date, sale_amount, region
) v
GROUP BY sale_id
HAVING count(*) > 1
