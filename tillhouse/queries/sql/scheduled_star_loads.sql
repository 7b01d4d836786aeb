-- The ledger of loading the feed into the stored star one month of arrival at a time.
WITH runs AS (SELECT DISTINCT strftime(received_at, '%Y-%m') AS run_month FROM sale_feed), accepted AS (
    SELECT *, strftime(received_at, '%Y-%m') AS run_month,
           is_first AND transaction_id NOT IN (SELECT transaction_id FROM star_transactions) AS appended
    FROM {{storable_records advanced_records feed_records}}
    QUALIFY arrival = min(arrival) OVER (PARTITION BY run_month, transaction_id)
), needed AS (
    SELECT run_month, table_name, key, bool_or(appended) AS appended
    FROM (UNPIVOT accepted ON customer_id AS customers, product_id AS products, transaction_id AS transactions
          INTO NAME table_name VALUE key)
    GROUP BY ALL
), stored AS (
    SELECT 'customers' AS table_name, customer_id AS key FROM star_customers
    UNION ALL SELECT 'products', product_id FROM star_products
    UNION ALL SELECT 'transactions', transaction_id FROM star_transactions
), written AS (
    SELECT table_name, min(run_month) AS run_month
    FROM needed ANTI JOIN stored USING (table_name, key) WHERE appended GROUP BY table_name, key
)
SELECT *,
       (SELECT count(*) FROM needed n WHERE n.table_name = e.table_name AND n.run_month = e.run_month) AS rows_prepared,
       (SELECT count(*) FROM written w WHERE w.table_name = e.table_name AND w.run_month = e.run_month) AS rows_written,
       (SELECT count(*) FROM written w WHERE w.table_name = e.table_name AND w.run_month <= e.run_month)
           + (SELECT count(*) FROM stored s WHERE s.table_name = e.table_name) AS rows_after
FROM (SELECT run_month, unnest(['customers', 'products', 'transactions']) AS table_name FROM runs) e
