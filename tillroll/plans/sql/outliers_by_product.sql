SELECT g.product_id, g.n_sales, g.n_outliers, CAST(g.n_outliers AS DOUBLE) / g.n_sales AS outlier_share,
       p.product_price AS catalog_price
FROM (
  SELECT product_id, count(*) AS n_sales, count(*) FILTER (WHERE price > 1000) AS n_outliers
  FROM __priced__ x
  GROUP BY product_id
) g
LEFT JOIN products p ON g.product_id = p.product_id
