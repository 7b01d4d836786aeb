-- The three standard reports. The source tells which sales count for their region and which have a stored product.
WITH sales AS {{source}}, totals AS (
    SELECT 'region' AS report, region AS label, NULL AS product_name, sum(total_value) AS total
    FROM sales WHERE counts_for_region GROUP BY region
    UNION ALL
    SELECT 'top_product', product_id, product_name, sum(total_value) FROM sales WHERE has_product GROUP BY ALL
    UNION ALL
    SELECT 'month', strftime(date_std, '%Y-%m'), NULL, sum(total_value)
    FROM sales WHERE date_std IS NOT NULL GROUP BY ALL
)
SELECT report,
       row_number() OVER (PARTITION BY report
                          ORDER BY if(report = 'month', 0, total) DESC NULLS LAST, label NULLS FIRST)::INT AS position,
       label, product_name, total::DECIMAL(22,2) AS total_sales
FROM totals QUALIFY report <> 'top_product' OR position <= 5
