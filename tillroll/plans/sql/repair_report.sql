SELECT sale_id, product_id, quantity, reason, old_amount, new_amount
FROM __clean_rows__ c
WHERE reason IS NOT NULL
