SELECT rank, customer_id, n_sales, sum_sales
FROM (
  SELECT customer_id, n_sales, sum_sales,
         CAST(row_number() OVER (ORDER BY sum_sales DESC, customer_id) AS INTEGER) AS rank
  FROM (
    SELECT customer_id, count(*) AS n_sales, CAST(sum(sale_amount) AS BIGINT) AS sum_sales
    FROM __clean_sales__ c
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
  ) g
  WHERE sum_sales IS NOT NULL
) r
WHERE rank <= 100
