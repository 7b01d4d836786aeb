-- The columns of the fact table.
SELECT transaction_id, customer_id, product_id, quantity, date, date_std, region, total_value,
       has_missing_customer, had_negative_quantity, had_date_format_issue, has_suspicious_values
FROM {{source}}
