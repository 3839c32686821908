WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', sale_date) AS month FROM __clean_sales__ c
  WHERE customer_id IS NOT NULL AND sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-07-31'
), cohorts AS (
  SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM active
)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       count(*) AS n_active, any_value(size) AS cohort_size, count(*) / CAST(any_value(size) AS DOUBLE) AS retention
FROM cohorts JOIN (SELECT cohort, count(DISTINCT customer_id) AS size FROM cohorts GROUP BY cohort) s USING (cohort)
GROUP BY cohort, month
