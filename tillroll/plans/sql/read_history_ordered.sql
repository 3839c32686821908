SELECT product_id, region, count_sales, sum_sales, average_sale_amount, insert_date
FROM sales_aggr
ORDER BY insert_date
