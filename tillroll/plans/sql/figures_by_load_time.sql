WITH loads AS (
  SELECT DISTINCT loaded_at AS t FROM sales_temp
), latest AS (
  SELECT t, s.*, max(loaded_at) OVER (PARTITION BY t, sale_id) AS latest_load
  FROM loads JOIN sales_temp s ON s.loaded_at <= t
  WHERE region IS NULL OR length(rtrim(region)) <= 5
), kept AS (
  SELECT DISTINCT t, sale_id, customer_id, product_id, quantity, sale_date, sale_amount, region,
         CASE WHEN quantity <> 0 THEN CAST(sale_amount AS DOUBLE) / quantity END AS price
  FROM latest WHERE loaded_at = latest_load
), means AS (
  SELECT t, avg(price) FILTER (WHERE price <= 1000) AS m FROM kept GROUP BY t
), repaired AS (
  SELECT t, product_id, region, m, round(CASE WHEN price > 1000 THEN m * quantity ELSE sale_amount END) AS a FROM kept JOIN means USING (t)
), clean AS (
  SELECT t, product_id, region,
         CAST(CASE WHEN a IS NULL THEN round(m) ELSE greatest(least(a, 2147483647), -2147483648) END AS BIGINT) AS amount
  FROM repaired
), groups AS (
  SELECT t, product_id, region, count(*) AS n, sum(amount) AS amount FROM clean GROUP BY t, product_id, region
), final AS (
  SELECT * FROM groups WHERE t = (SELECT max(t) FROM loads)
), figures AS (
  SELECT g.t, sum(g.n) AS n, sum(g.amount) AS amount, count(*) AS n_groups, count(f.n) AS n_settled
  FROM groups g LEFT JOIN final f
    ON f.product_id IS NOT DISTINCT FROM g.product_id AND f.region IS NOT DISTINCT FROM g.region
   AND f.n = g.n AND f.amount IS NOT DISTINCT FROM g.amount
  GROUP BY g.t
)
SELECT timezone('UTC', t) AS loaded_at, CAST(coalesce(n, 0) AS BIGINT) AS count_sales, CAST(amount AS BIGINT) AS sum_sales,
       m AS mean_price, coalesce(n_groups, 0) AS n_groups, coalesce(n_settled, 0) AS n_settled
FROM loads LEFT JOIN means USING (t) LEFT JOIN figures USING (t)
