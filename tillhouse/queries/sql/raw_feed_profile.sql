-- The number of raw records, and of those with no customer, a negative quantity or a non-standard date.
SELECT count(*) AS total_records, count(*) - count(customer_id) AS missing_customers,
       count(*) FILTER (quantity < 0) AS negative_quantities,
       count(*) FILTER (coalesce(date, '') NOT LIKE '%Z%') AS non_standard_dates
FROM sale_feed
