-- How much of each month's reported sales rests on rows with a quality flag.
WITH flags AS (
    SELECT strftime(date_std, '%Y-%m') AS month, total_value,
           unnest(['has_missing_customer', 'had_negative_quantity', 'had_date_format_issue', 'has_suspicious_values',
                   'any']) AS flag,
           unnest([has_missing_customer, had_negative_quantity, had_date_format_issue, has_suspicious_values,
                   has_missing_customer OR had_negative_quantity OR had_date_format_issue
                   OR has_suspicious_values]) AS held
    FROM star_transactions
)
SELECT month, flag, count(*) FILTER (held) AS flagged,
       coalesce(sum(total_value) FILTER (held), 0)::DECIMAL(22,2) AS flagged_sales,
       coalesce(sum(total_value), 0)::DECIMAL(22,2) AS monthly_sales, flagged / count(*) AS flagged_share
FROM flags GROUP BY month, flag
