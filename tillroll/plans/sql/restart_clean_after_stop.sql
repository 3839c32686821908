SELECT sale_id, customer_id, product_id, quantity, sale_date, new_amount AS sale_amount, region
FROM __clean_rows__ c
