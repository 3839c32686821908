WITH ranges AS (
  SELECT product_id, (CAST(sale_amount AS DOUBLE) - 0.5) / quantity AS low, (CAST(sale_amount AS DOUBLE) + 0.5) / quantity AS high
  FROM __repair_input__ r WHERE product_id IS NOT NULL AND quantity > 0 AND sale_amount > 0
), kinds AS (
  SELECT product_id, low, high, count(*) AS n FROM ranges GROUP BY ALL
), ends AS (
  SELECT product_id, low AS price FROM kinds UNION SELECT product_id, high FROM kinds
), agreeing AS (
  SELECT e.product_id, e.price, coalesce(sum(n), 0) AS n
  FROM ends e LEFT JOIN kinds k ON k.product_id = e.product_id AND low <= price AND price < high
  GROUP BY e.product_id, e.price
), best AS (
  SELECT product_id, max(n) AS most, arg_min(price, price) FILTER (WHERE n = m) AS price_low
  FROM (SELECT *, max(n) OVER (PARTITION BY product_id) AS m FROM agreeing) GROUP BY product_id
)
SELECT b.product_id, (SELECT count(*) FROM ranges r WHERE r.product_id = b.product_id) AS n_sales, CAST(most AS BIGINT) AS n_agreeing, price_low,
       (SELECT min(price) FROM agreeing a WHERE a.product_id = b.product_id AND a.price > b.price_low AND a.n < b.most) AS price_high,
       product_price AS catalog_price
FROM best b LEFT JOIN products USING (product_id)
