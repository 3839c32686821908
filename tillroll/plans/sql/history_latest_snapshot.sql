SELECT product_id, region, count_sales, sum_sales, average_sale_amount, insert_date,
       count(*) OVER (PARTITION BY product_id, region, insert_date) AS n_versions
FROM (
  SELECT *, max(insert_date) OVER (PARTITION BY product_id, region) AS latest_date
  FROM (SELECT DISTINCT * FROM sales_aggr) d
) l
WHERE insert_date = latest_date
