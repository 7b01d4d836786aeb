-- Sales by month and region kept current from the feed, with corrections replacing what they correct.
SELECT strftime(date_std, '%Y-%m') AS month, region, count(*) AS transactions,
       sum(total_value)::DECIMAL(22,2) AS total_sales
FROM {{latest_records}} WHERE date_std IS NOT NULL GROUP BY ALL
