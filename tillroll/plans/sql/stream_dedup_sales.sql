SELECT * FROM __distinct_sales__ d
