-- Which of the eight checks each record fails. Missing customers are flagged and become 'Unknown'.
SELECT record_id, coalesce(r.customer_id, 'Unknown') AS customer_id,
       r.customer_id IS NULL AS missing_customer,
       had_negative_quantity AS negative_quantities,
       count(*) OVER (PARTITION BY transaction_id) > 1 AS duplicate_transactions,
       product_id IS NULL OR product_name IS NULL OR price IS NULL AS missing_product_info,
       price IS NULL OR price <= 0 AS invalid_prices,
       unreadable_date AS date_issues,
       transaction_id IS NULL AS missing_transaction_ids,
       has_suspicious_values AS suspicious_values
FROM {{typed_records feed_records}} r
