-- The source's sales for reports in which every total counts for its region.
SELECT *, true AS counts_for_region, product_id IS NOT NULL AS has_product FROM {{source}}
