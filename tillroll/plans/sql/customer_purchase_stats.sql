SELECT customer_id, count(*) AS n_sales, CAST(sum(sale_amount) AS BIGINT) AS sum_sales,
       count(DISTINCT product_id) AS n_products, count(DISTINCT sale_date) AS n_days,
       min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
FROM __clean_sales__ c
WHERE customer_id IS NOT NULL
GROUP BY customer_id
