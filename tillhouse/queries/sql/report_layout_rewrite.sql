-- Figures per month and region, read from a copy of the fact table laid out for filtered reports.
SELECT strftime(date_std, '%Y-%m') AS month, region, count(*) AS transactions, count(DISTINCT product_id) AS products,
       min(date_std) AS first_day, max(date_std) AS last_day, sum(total_value)::DECIMAL(22,2) AS total_sales
FROM star_transactions GROUP BY ALL
