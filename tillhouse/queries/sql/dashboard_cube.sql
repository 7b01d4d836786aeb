-- A stored summary for every combination of month, region and category that a dashboard can filter on.
SELECT grouping(month) = 0 AS by_month, grouping(region) = 0 AS by_region, grouping(category) = 0 AS by_category,
       month, region, category, count(*) AS transactions, sum(quantity)::BIGINT AS units,
       sum(total_value)::DECIMAL(22,2) AS total_sales,
       count(DISTINCT customer_id) FILTER (customer_id NOT IN ('', 'GUEST', 'Unknown')) AS customers
FROM (SELECT *, strftime(date_std, '%Y-%m') AS month FROM {{stored_sales}})
GROUP BY CUBE (month, region, category) HAVING count(*) > 0
