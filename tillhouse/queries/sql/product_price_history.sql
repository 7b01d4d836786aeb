-- A stored table of each product's prices as dated periods, derived from the wide table.
WITH daily AS (
    SELECT product_id, date_std, price
    FROM sales_wide WHERE product_id IS NOT NULL AND date_std IS NOT NULL AND price > 0
    GROUP BY product_id, date_std, price
    QUALIFY row_number() OVER (PARTITION BY product_id, date_std ORDER BY count(*) DESC, price) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY date_std)
              - row_number() OVER (PARTITION BY product_id, price ORDER BY date_std) AS run
    FROM daily
), periods AS (
    SELECT product_id, price, min(date_std) AS valid_from, count(*) AS days_seen
    FROM runs GROUP BY product_id, price, run
)
SELECT product_id, (row_number() OVER in_time)::INT AS version, price, valid_from,
       lead(valid_from) OVER in_time AS valid_to, days_seen
FROM periods WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from)
