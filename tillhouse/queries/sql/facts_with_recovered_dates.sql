-- The fact table of a new star whose missing days are filled in from a view recovered_dates of the same feed.
WITH dated AS (
    SELECT f.record_id, f.date, coalesce(date_std, recovered_date) AS day,
           f.date IS NOT NULL AND day IS NULL AS unreadable,
           if(date_std IS NULL, coalesce(method, 'none'), 'standard') AS date_source
    FROM {{standardize_dates}} f LEFT JOIN recovered_dates USING (record_id)
), flagged AS (
    SELECT record_id, day, date_source,
           if(bool_or(unreadable) OVER (), unreadable, coalesce(date <> strftime(day, '%Y-%m-%d'), true)) AS issue
    FROM dated
)
SELECT transaction_id, customer_id, product_id, quantity, date, day AS date_std, region, total_value,
       has_missing_customer, had_negative_quantity, issue AS had_date_format_issue, has_suspicious_values, date_source
FROM {{accepted_records advanced_records feed_records}} JOIN flagged USING (record_id)
