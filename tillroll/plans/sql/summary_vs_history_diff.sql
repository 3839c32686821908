WITH s AS (
  SELECT * FROM __clean_and_summarize__ x
), l AS (
  SELECT DISTINCT * FROM sales_aggr WHERE insert_date = (SELECT max(insert_date) FROM sales_aggr)
)
SELECT CASE WHEN s.count_sales IS NOT NULL THEN s.product_id ELSE l.product_id END AS product_id,
       CASE WHEN s.count_sales IS NOT NULL THEN s.region ELSE l.region END AS region,
       s.count_sales AS count_now, s.sum_sales AS sum_now,
       l.count_sales AS count_prev, l.sum_sales AS sum_prev,
       s.sum_sales - l.sum_sales AS sum_change
FROM s FULL OUTER JOIN l ON s.product_id = l.product_id AND s.region = l.region
