WITH days AS (
  SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-07-31', INTERVAL 1 DAY)) AS DATE) AS sale_date
), sold AS (
  SELECT product_id, sale_date, sum(quantity) AS units FROM __clean_sales__ c GROUP BY product_id, sale_date
), daily AS (
  SELECT product_id, sale_date, CAST(coalesce(units, 0) AS BIGINT) AS units
  FROM (SELECT product_id, sale_date FROM products CROSS JOIN days) grid LEFT JOIN sold USING (product_id, sale_date)
)
SELECT product_id, sale_date, units,
       CAST(sum(units) OVER (PARTITION BY product_id ORDER BY sale_date
                             RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS units_28_days
FROM daily
