-- Repair input with the repair reason, the stored and the written amount.
SELECT
  sale_id, customer_id, product_id, quantity, sale_date, region, reason,
  sale_amount AS old_amount,
  CASE WHEN a >= 2147483647 THEN 2147483647 WHEN a <= -2147483648 THEN -2147483648 ELSE CAST(a AS BIGINT) END
    AS after_outlier,
  CAST(COALESCE(
    CASE WHEN a >= 2147483647 THEN 2147483647 WHEN a <= -2147483648 THEN -2147483648 ELSE CAST(a AS BIGINT) END,
    CASE WHEN mr >= 2147483647 THEN 2147483647 WHEN mr <= -2147483648 THEN -2147483648 ELSE CAST(mr AS BIGINT) END
  ) AS INTEGER) AS new_amount
FROM (
  SELECT p.*,
    CASE WHEN price > 1000 THEN 'outlier' WHEN sale_amount IS NULL THEN 'missing' END AS reason,
    round(CASE WHEN price > 1000 THEN mp.m * quantity ELSE sale_amount END) AS a,
    round(mp.m) AS mr
  FROM __priced__ p CROSS JOIN __mean_price__ mp
) x
