-- The wide table after it has been replaced by the cleaned records of the delivered JSON files.
SELECT transaction_id, customer_id, product_id, product_name, category, price, quantity, date, date_std, region,
       total_value, has_missing_customer, had_negative_quantity, had_date_format_issue
FROM {{accepted_records basic_records json_records file_elements}}
