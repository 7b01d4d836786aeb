-- The source's records with their numbers, their day and the fault, if any, that keeps them from being stored.
WITH typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(price_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(trim(price_text) AS DECIMAL(18,6)) END AS price,
           try_cast(abs(raw_quantity::HUGEINT) AS BIGINT) AS quantity
    FROM {{source}} LEFT JOIN {{date_readings source}} USING (date)
), totalled AS (
    SELECT *,
           (quantity::DECIMAL(20,0) * price)::DECIMAL(38,6) AS absolute_total,
           (raw_quantity::DECIMAL(20,0) * price)::DECIMAL(38,6) AS signed_total
    FROM typed
)
SELECT *,
       coalesce(raw_quantity < 0, false) AS had_negative_quantity,
       coalesce(date <> strftime(date_std, '%Y-%m-%d'), true) AS reformatted,
       date IS NOT NULL AND date_std IS NULL AS unreadable_date,
       coalesce(quantity > 1000 OR price < 0.01 OR signed_total > 100000, false) AS has_suspicious_values,
       coalesce(greatest(length(transaction_id), length(customer_id)) > 50 OR length(product_id) > 30
                OR length(product_name) > 150 OR greatest(length(category), length(date), length(region)) > 100,
                false) AS is_too_long,
       coalesce(abs(raw_quantity::HUGEINT) > 2147483647 OR abs(round(price::DECIMAL(38,6), 2)) >= 100000000
                OR abs(round(signed_total, 2)) >= 10000000000, false) AS is_out_of_range,
       CASE WHEN transaction_id IS NULL THEN 'missing_id'
            WHEN is_too_long THEN 'too_long'
            WHEN is_out_of_range THEN 'out_of_range' END AS fault
FROM totalled
