WITH dates AS (
  SELECT DISTINCT insert_date AS d FROM sales_aggr
), bounds AS (
  SELECT min(d) AS lo, max(d) AS hi FROM dates
), calendar AS (
  SELECT CAST(unnest(generate_series(
           CAST(lo + CAST((9 - isodow(lo)) % 7 AS INTEGER) AS TIMESTAMP),
           CAST(hi AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS run_date
  FROM bounds
)
SELECT run_date AS missing_date,
       CAST((run_date - (SELECT max(d) FROM dates WHERE d < run_date)) // 7 AS INTEGER) AS weeks_since_previous
FROM calendar
WHERE run_date NOT IN (SELECT d FROM dates)
