-- A fact table kept current from the feed, holding the latest version of each sale.
SELECT transaction_id, customer_id, product_id, quantity, date, date_std, region, total_value, has_missing_customer,
       had_negative_quantity, unreadable_date AS had_date_format_issue, has_suspicious_values, record_id
FROM {{latest_records}}
