-- The JSON log cleaned continuously into a wide table, each line once however often it is replayed.
SELECT line_id, transaction_id, customer_id, product_id, product_name, category, price, quantity, date, date_std,
       region, total_value, has_missing_customer, had_negative_quantity, had_date_format_issue
FROM {{basic_records json_records record_lines}}
