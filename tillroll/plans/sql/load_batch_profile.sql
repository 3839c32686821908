WITH rows AS (
  SELECT *, row(sale_id, customer_id, product_id, quantity, sale_date, sale_amount, region) AS sale FROM sales_temp
), seen AS (
  SELECT *, min(loaded_at) OVER (PARTITION BY sale_id) < loaded_at AS known_id,
            min(loaded_at) OVER (PARTITION BY sale) < loaded_at AS known_row
  FROM rows
)
SELECT timezone('UTC', loaded_at) AS loaded_at, count(*) AS n_rows,
       count(DISTINCT sale_id) FILTER (WHERE NOT known_id) AS n_new_ids,
       count(*) FILTER (WHERE known_row) AS n_repeats,
       count(DISTINCT sale_id) FILTER (WHERE known_id AND NOT known_row) AS n_changed,
       min(sale_date) AS min_sale_date, max(sale_date) AS max_sale_date
FROM seen GROUP BY loaded_at
