-- The stored transactions with parents that exist and one spelling for each region.
WITH parents AS (
    SELECT 'customer' AS kind, customer_id AS id FROM star_customers
    UNION ALL SELECT 'product', product_id FROM star_products
), orphans AS (
    SELECT *, lower(strip_accents(trim(id, ' '))) AS folded
    FROM (SELECT 'customer' AS kind, customer_id AS id FROM star_transactions
          UNION SELECT 'product', product_id FROM star_transactions
          EXCEPT FROM parents)
    WHERE id IS NOT NULL
), matches AS (
    SELECT kind, lower(strip_accents(trim(id, ' '))) AS folded, min(id) AS parent FROM parents GROUP BY ALL
), repairs AS (
    SELECT kind, id, coalesce(parent, min(id) OVER (PARTITION BY kind, folded)) AS repaired,
           if(parent IS NULL, 'added', 'matched') AS repair
    FROM orphans LEFT JOIN matches USING (kind, folded)
), regions AS (
    SELECT region, first(region ORDER BY sales DESC, region)
               OVER (PARTITION BY lower(strip_accents(trim(region, ' ')))) AS usual
    FROM (SELECT region, count(*) AS sales FROM star_transactions GROUP BY region)
)
SELECT transaction_id, coalesce(c.repaired, t.customer_id) AS customer_id,
       coalesce(p.repaired, t.product_id) AS product_id, usual AS region, total_value, product_name,
       coalesce(c.repair, 'kept') AS customer_repair, coalesce(p.repair, 'kept') AS product_repair
FROM star_transactions t
LEFT JOIN repairs c ON c.kind = 'customer' AND c.id = t.customer_id
LEFT JOIN repairs p ON p.kind = 'product' AND p.id = t.product_id
LEFT JOIN regions USING (region)
LEFT JOIN star_products s ON s.product_id = coalesce(p.repaired, t.product_id)
