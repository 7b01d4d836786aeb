-- The feed cleaned for the wide table: null customers kept, absolute totals and three flags.
SELECT record_id, transaction_id, customer_id, product_id, product_name, category, price, quantity, date, date_std,
       region, total_value, has_missing_customer, had_negative_quantity, had_date_format_issue
FROM {{basic_records feed_records}}
