-- Total sales per region, returns included, largest first.
SELECT region, sum(total_value)::DECIMAL(22,2) AS total_sales,
       row_number() OVER (ORDER BY sum(total_value) DESC NULLS LAST, region NULLS FIRST)::INT AS position
FROM star_transactions GROUP BY region
