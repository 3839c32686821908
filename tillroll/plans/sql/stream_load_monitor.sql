SELECT
  timezone('UTC', loaded_at) AS loaded_at,
  count(*) AS n_rows,
  count(*) FILTER (WHERE sale_amount IS NULL) AS null_amounts,
  count(*) FILTER (WHERE quantity IS NULL OR quantity <= 0) AS bad_quantity,
  count(*) FILTER (WHERE quantity <> 0 AND CAST(sale_amount AS DOUBLE) / quantity > 1000) AS price_above_1000,
  count(*) FILTER (WHERE length(rtrim(region)) > 5) AS region_too_long,
  count(*) FILTER (WHERE region IS NULL OR region NOT IN ('North', 'South', 'East', 'West')) AS unknown_region
FROM sales_temp
GROUP BY loaded_at
