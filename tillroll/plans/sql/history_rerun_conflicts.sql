SELECT product_id, region, insert_date, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions,
       min(sum_sales) AS min_sum, max(sum_sales) AS max_sum
FROM (
  SELECT product_id, region, count_sales, sum_sales, average_sale_amount, insert_date, count(*) AS copies
  FROM sales_aggr
  GROUP BY product_id, region, count_sales, sum_sales, average_sale_amount, insert_date
) v
GROUP BY product_id, region, insert_date
HAVING sum(copies) > 1
