SELECT sale_id, timezone('UTC', loaded_at) AS loaded_at, region, CAST(length(rtrim(region)) AS INTEGER) AS region_length
FROM sales_temp
WHERE length(rtrim(region)) > 5
