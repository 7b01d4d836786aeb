-- Records and quality faults per hour of arrival, kept current from the feed.
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS records,
       count(*) FILTER (missing_customer) AS missing_customer,
       count(*) FILTER (negative_quantities) AS negative_quantities,
       count(*) FILTER (missing_product_info) AS missing_product_info,
       count(*) FILTER (invalid_prices) AS invalid_prices,
       count(*) FILTER (date_issues) AS date_issues,
       count(*) FILTER (missing_transaction_ids) AS missing_transaction_ids,
       count(*) FILTER (suspicious_values) AS suspicious_values
FROM sale_feed JOIN {{quality_check_suite}} USING (record_id) GROUP BY hour_start
