-- The source's storable records in their stored types, marking the first and the last of each id.
SELECT * REPLACE (round(price, 2)::DECIMAL(10,2) AS price, quantity::INT AS quantity,
                  round(total_value, 2)::DECIMAL(12,2) AS total_value),
       arrival = min(arrival) OVER (PARTITION BY transaction_id) AS is_first,
       arrival = max(arrival) OVER (PARTITION BY transaction_id) AS is_last
FROM {{source}} WHERE fault IS NULL
