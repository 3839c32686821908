WITH priced AS (
  SELECT c.*, reason IS NOT NULL AND product_price IS NOT NULL AND quantity > 0 AS restated,
         CAST(round(product_price * quantity) AS BIGINT) AS at_catalog
  FROM __clean_rows__ c LEFT JOIN products USING (product_id)
), amounts AS (
  SELECT *, CASE WHEN restated THEN at_catalog ELSE new_amount END AS restated_amount FROM priced
)
SELECT product_id, region, count(*) AS count_sales, count(*) FILTER (WHERE restated) AS n_restated,
       CAST(sum(new_amount) AS BIGINT) AS sum_sales, CAST(sum(restated_amount) AS BIGINT) AS restated_sum,
       CAST(sum(restated_amount) - sum(new_amount) AS BIGINT) AS sum_change
FROM amounts GROUP BY product_id, region
