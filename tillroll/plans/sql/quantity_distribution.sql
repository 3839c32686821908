SELECT quantity, count(*) AS n_sales, CAST(sum(sale_amount) AS BIGINT) AS sum_sales,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM __clean_sales__ t) AS share
FROM __clean_sales__ c
GROUP BY quantity
