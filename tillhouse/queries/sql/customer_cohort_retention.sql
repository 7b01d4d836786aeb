-- How many of the customers who first bought in a month buy again in each later month.
WITH purchases AS (
    SELECT *, min(date_std) OVER (PARTITION BY customer_id) AS first_day
    FROM star_transactions
    WHERE customer_id NOT IN ('', 'GUEST', 'Unknown') AND date_std IS NOT NULL AND total_value > 0
), cohorts AS (
    SELECT strftime(first_day, '%Y-%m') AS cohort_month, date_diff('month', first_day, date_std)::INT AS months_since,
           count(DISTINCT customer_id) AS customers, sum(total_value)::DECIMAL(22,2) AS total_sales
    FROM purchases GROUP BY ALL
)
SELECT *, customers / max(customers) OVER (PARTITION BY cohort_month) AS retention FROM cohorts
