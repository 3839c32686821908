SELECT region, count(*) AS n_rows,
       CASE WHEN region IS NULL THEN NULL ELSE region IN ('North', 'South', 'East', 'West') END AS canonical,
       lower(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS folded
FROM sales_temp
GROUP BY region
