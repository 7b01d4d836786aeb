-- The product ids that are one article through renames and relistings.
SELECT member AS product_id, least_member AS group_id, count(*) OVER same_article AS group_size,
       coalesce(sum(records) OVER same_article, 0)::BIGINT AS group_records
FROM {{least_connected product_links}}
LEFT JOIN (SELECT product.id AS member, count(*) AS records FROM sale_feed GROUP BY ALL) USING (member)
WINDOW same_article AS (PARTITION BY least_member)
