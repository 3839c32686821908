WITH u AS (
  SELECT * FROM (SELECT DISTINCT * FROM sales_aggr) d
  QUALIFY count(*) OVER (PARTITION BY product_id, region, insert_date) = 1
)
SELECT product_id, region, insert_date, sum_sales,
       lag(insert_date) OVER w AS prev_date,
       lag(sum_sales) OVER w AS prev_sum,
       CAST(sum_sales AS BIGINT) - lag(sum_sales) OVER w AS change,
       CAST((insert_date - lag(insert_date) OVER w) // 7 AS INTEGER) AS weeks
FROM u
WINDOW w AS (PARTITION BY product_id, region ORDER BY insert_date)
