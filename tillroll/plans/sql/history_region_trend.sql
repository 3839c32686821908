SELECT insert_date, region, count(product_id) AS n_products, max(versions) AS n_versions,
       CAST(sum(sales) AS BIGINT) AS total_sales, CAST(sum(revenue) AS BIGINT) AS total_revenue
FROM (
  SELECT insert_date, region, product_id, count(*) AS versions, sum(count_sales) AS sales, sum(sum_sales) AS revenue
  FROM (SELECT DISTINCT * FROM sales_aggr) d
  GROUP BY insert_date, region, product_id
) p
GROUP BY insert_date, region
