SELECT CAST(isodow(sale_date) AS INTEGER) AS weekday, region,
       count(*) AS count_sales, CAST(sum(sale_amount) AS BIGINT) AS sum_sales
FROM __clean_sales__ c
WHERE sale_date IS NOT NULL
GROUP BY 1, 2
