-- Each region's monthly sales against the month before and the same month a year earlier.
WITH totals AS (
    SELECT region, date_trunc('month', date_std) AS first_day, sum(total_value)::DECIMAL(22,2) AS sales
    FROM star_transactions WHERE date_std IS NOT NULL AND total_value IS NOT NULL GROUP BY ALL
)
SELECT t.region, strftime(t.first_day, '%Y-%m') AS month, t.sales AS monthly_sales,
       m.sales AS previous_sales, y.sales AS year_ago_sales,
       CASE WHEN m.sales > 0 THEN t.sales::DOUBLE / m.sales::DOUBLE END AS month_ratio,
       CASE WHEN y.sales > 0 THEN t.sales::DOUBLE / y.sales::DOUBLE END AS year_ratio
FROM totals t
LEFT JOIN totals m ON m.region IS NOT DISTINCT FROM t.region AND m.first_day = t.first_day - INTERVAL 1 MONTH
LEFT JOIN totals y ON y.region IS NOT DISTINCT FROM t.region AND y.first_day = t.first_day - INTERVAL 1 YEAR
