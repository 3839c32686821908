WITH r AS (
  SELECT product_id, CAST(COALESCE(sum(sale_amount), 0) AS BIGINT) AS revenue
  FROM __clean_sales__ c
  GROUP BY product_id
), ranked AS (
  SELECT product_id, revenue,
         CAST(revenue AS DOUBLE) / (SELECT sum(revenue) FROM r) AS share,
         CAST(row_number() OVER (ORDER BY revenue DESC, product_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM r
)
SELECT product_id, revenue, share, rank,
       sum(share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM ranked
