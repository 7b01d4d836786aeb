-- The feed cleaned for the star: guest customers, signed totals and four flags.
SELECT record_id, transaction_id, customer_id, product_id, product_name, category, price, quantity, date, date_std,
       region, total_value, has_missing_customer, had_negative_quantity, had_date_format_issue, has_suspicious_values
FROM {{advanced_records feed_records}}
