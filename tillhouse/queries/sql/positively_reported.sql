-- The source's sales for reports in which only positive totals count for a region.
SELECT *, total_value > 0 AS counts_for_region, product_id IS NOT NULL AS has_product FROM {{source}}
