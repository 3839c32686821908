SELECT product_id, count(*) AS n_rows, CAST(sum(sale_amount) AS BIGINT) AS total_amount,
       min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
FROM sales_temp
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
GROUP BY product_id
