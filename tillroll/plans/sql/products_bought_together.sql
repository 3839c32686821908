WITH bought AS (
  SELECT DISTINCT customer_id, product_id FROM __clean_sales__ c WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), buyers AS (
  SELECT product_id, count(*) AS n FROM bought GROUP BY product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both, any_value(x.n) AS n_a, any_value(y.n) AS n_b,
       count(*) * CAST((SELECT count(DISTINCT customer_id) FROM bought) AS DOUBLE) / (CAST(any_value(x.n) AS DOUBLE) * any_value(y.n)) AS lift
FROM bought a
JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
JOIN buyers x ON x.product_id = a.product_id
JOIN buyers y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
