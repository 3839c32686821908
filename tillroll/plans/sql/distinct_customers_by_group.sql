SELECT product_id, region, count(DISTINCT customer_id) AS n_customers, count(*) AS n_sales
FROM __clean_sales__ c
GROUP BY product_id, region
