-- The records of the JSON files in a watched folder, each file cleaned and checked on its own as it lands.
SELECT file_id, position, transaction_id, customer_id, product_id, product_name, category, price, quantity, date,
       date_std, region, total_value, has_missing_customer, had_negative_quantity,
       if(bool_or(unreadable_date) OVER (PARTITION BY file_id), unreadable_date, reformatted) AS had_date_format_issue,
       has_suspicious_values
FROM {{advanced_records json_records file_elements}}
