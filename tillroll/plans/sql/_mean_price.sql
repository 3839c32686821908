-- The global mean of inlier unit prices (at most 1000).
SELECT avg(price) FILTER (WHERE price <= 1000) AS m FROM __priced__ p
