SELECT
  product_id, region,
  count(*) AS count_sales,
  CAST(sum(sale_amount) AS BIGINT) AS sum_sales,
  CASE WHEN count(sale_amount) = 0 THEN NULL
       ELSE CAST(CAST(sign(sum(sale_amount)) * ((20 * abs(sum(sale_amount)) + count(sale_amount)) // (2 * count(sale_amount))) AS DOUBLE) / 10
                 AS DECIMAL(18, 1))
  END AS average_sale_amount
FROM __clean_sales__ c
GROUP BY product_id, region
