-- A copy of the fact table after the feed's new sales and corrections are merged in, with each row's action.
WITH incoming AS (
    SELECT f.*,
           CASE WHEN s.transaction_id IS NULL THEN 'inserted'
                WHEN (f.customer_id, f.product_id, f.quantity, f.date, f.region, f.total_value)
                     IS DISTINCT FROM (s.customer_id, s.product_id, s.quantity, s.date, s.region, s.total_value)
                THEN 'updated' ELSE 'unchanged' END AS action
    FROM {{fact_rows latest_records}} f LEFT JOIN star_transactions s ON f.transaction_id = s.transaction_id
)
SELECT * FROM incoming WHERE action <> 'unchanged'
UNION ALL
SELECT s.*, coalesce(action, 'untouched')
FROM star_transactions s LEFT JOIN incoming USING (transaction_id) WHERE action IS DISTINCT FROM 'updated'
