SELECT sale_id, sale_date, timezone('UTC', loaded_at) AS loaded_at, problem
FROM (
  SELECT sale_id, sale_date, loaded_at,
    CASE WHEN sale_date < DATE '2023-01-01' THEN 'before_period'
         WHEN sale_date > DATE '2024-07-31' THEN 'after_period'
         WHEN sale_date > CAST(timezone('UTC', loaded_at) AS DATE) THEN 'after_load' END AS problem
  FROM sales_temp
  WHERE sale_date IS NOT NULL
) x
WHERE problem IS NOT NULL
