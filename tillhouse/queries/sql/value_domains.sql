-- The regions and customers that occur in the feed.
SELECT 'region' AS domain, region AS value FROM sale_feed WHERE region <> ''
UNION
SELECT 'region', unnest(['North', 'South', 'East', 'West']) WHERE NOT EXISTS (FROM sale_feed WHERE region <> '')
UNION
SELECT 'customer', customer_id FROM sale_feed WHERE customer_id <> ''
