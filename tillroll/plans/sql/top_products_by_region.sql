SELECT region, rank, product_id, sum_sales
FROM (
  SELECT region, product_id, sum_sales,
         CAST(row_number() OVER (PARTITION BY region ORDER BY sum_sales DESC, product_id) AS INTEGER) AS rank
  FROM (
    SELECT region, product_id, CAST(sum(sale_amount) AS BIGINT) AS sum_sales
    FROM __clean_sales__ c
    WHERE product_id IS NOT NULL AND region IS NOT NULL
    GROUP BY region, product_id
  ) g
  WHERE sum_sales IS NOT NULL
) r
WHERE rank <= 5
