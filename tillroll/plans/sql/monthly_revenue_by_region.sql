SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, region,
       count(*) AS count_sales, CAST(sum(sale_amount) AS BIGINT) AS sum_sales
FROM __clean_sales__ c
GROUP BY 1, 2
