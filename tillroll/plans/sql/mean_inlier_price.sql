SELECT
  avg(price) FILTER (WHERE price <= 1000) AS mean_price,
  count(*) FILTER (WHERE price <= 1000) AS n_inliers,
  count(*) FILTER (WHERE price > 1000) AS n_outliers
FROM __priced__ p
