SELECT sale_date, count(*) AS n_sales, CAST(sum(sale_amount) AS BIGINT) AS revenue, max(first_loaded_at) AS last_loaded_at
FROM __distinct_sales__ d
GROUP BY sale_date
