SELECT product_id, region, count_sales, sum_sales
FROM __clean_and_summarize__ s
WHERE count_sales NOT BETWEEN -2147483648 AND 2147483647
   OR (sum_sales IS NOT NULL AND sum_sales NOT BETWEEN -2147483648 AND 2147483647)
