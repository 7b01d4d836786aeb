-- Daily sales per region with trailing 7-day, 28-day and year-to-date totals.
WITH daily AS (
    SELECT region, date_std, sum(total_value)::DECIMAL(22,2) AS day_sales
    FROM star_transactions WHERE date_std IS NOT NULL AND total_value IS NOT NULL GROUP BY ALL
)
SELECT d.*,
       sum(e.day_sales) FILTER (d.date_std - e.date_std < 7)::DECIMAL(22,2) AS sales_7d,
       sum(e.day_sales) FILTER (d.date_std - e.date_std < 28)::DECIMAL(22,2) AS sales_28d,
       sum(e.day_sales) FILTER (year(d.date_std) = year(e.date_std))::DECIMAL(22,2) AS year_to_date
FROM daily d JOIN daily e ON d.region IS NOT DISTINCT FROM e.region AND e.date_std <= d.date_std GROUP BY ALL
