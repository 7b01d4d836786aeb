-- Failures of each check per delivery, and the share of its records that fail any.
SELECT batch_id, min(received_at)::DATE AS first_day, count(*) AS records,
       count(*) FILTER (missing_customer) AS missing_customer,
       count(*) FILTER (negative_quantities) AS negative_quantities,
       count(*) FILTER (duplicate_transactions) AS duplicate_transactions,
       count(*) FILTER (missing_product_info) AS missing_product_info,
       count(*) FILTER (invalid_prices) AS invalid_prices,
       count(*) FILTER (date_issues) AS date_issues,
       count(*) FILTER (missing_transaction_ids) AS missing_transaction_ids,
       count(*) FILTER (suspicious_values) AS suspicious_values,
       count(failing) AS failing_records,
       count(failing) / count(*) AS failing_share
FROM sale_feed JOIN {{quality_check_suite}} USING (record_id)
LEFT JOIN (SELECT DISTINCT record_id, true AS failing FROM {{check_failures}}) USING (record_id)
GROUP BY batch_id
