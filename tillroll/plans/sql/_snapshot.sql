-- This week's clean summary stamped with the run date 2024-08-06, and whether it may be
-- stored: no NULL and counts and sums within 32 bits.
SELECT product_id, region, CAST(count_sales AS INTEGER) AS count_sales, CAST(sum_sales AS INTEGER) AS sum_sales,
       CAST(average_sale_amount AS DOUBLE) AS average_sale_amount, DATE '2024-08-06' AS insert_date,
       NOT EXISTS (
         SELECT 1 FROM __clean_and_summarize__ v
         WHERE product_id IS NULL OR region IS NULL OR sum_sales IS NULL OR average_sale_amount IS NULL
            OR count_sales > 2147483647 OR sum_sales NOT BETWEEN -2147483648 AND 2147483647
       ) AS valid
FROM __clean_and_summarize__ s
WHERE count_sales <= 2147483647 AND sum_sales BETWEEN -2147483648 AND 2147483647
