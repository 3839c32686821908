WITH days AS (
  SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-07-31', INTERVAL 1 DAY)) AS DATE) AS sale_date
), bought AS (
  SELECT DISTINCT customer_id, sale_date AS day FROM __repair_input__ r
  WHERE customer_id IS NOT NULL AND sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-07-31'
), active AS (
  SELECT DISTINCT customer_id, CAST(day + CAST(n AS INTEGER) AS DATE) AS sale_date FROM bought CROSS JOIN range(28) r(n)
), changes AS (
  SELECT coalesce(a.sale_date, b.sale_date + 1) AS sale_date, a.customer_id AS now_, b.customer_id AS before_
  FROM active a FULL JOIN active b ON a.customer_id = b.customer_id AND a.sale_date = b.sale_date + 1
)
SELECT sale_date, coalesce(n_buyers, 0) AS n_buyers, coalesce(n_active, 0) AS n_active,
       coalesce(n_joined, 0) AS n_joined, coalesce(n_left, 0) AS n_left
FROM days
LEFT JOIN (SELECT day AS sale_date, count(*) AS n_buyers FROM bought GROUP BY day) USING (sale_date)
LEFT JOIN (
  SELECT sale_date, count(now_) AS n_active, count(*) FILTER (WHERE before_ IS NULL) AS n_joined,
         count(*) FILTER (WHERE now_ IS NULL) AS n_left
  FROM changes GROUP BY sale_date
) USING (sale_date)
