-- The five best sellers of every run of seven days, kept current from the feed.
WITH totals AS (
    SELECT window_start, product_id, sum(total_value)::DECIMAL(22,2) AS total_sales
    FROM (SELECT *, received_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
          FROM {{storable_records advanced_records feed_records}} WHERE total_value IS NOT NULL)
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY total_sales DESC, product_id)::INT AS position,
       product_id, product_name, total_sales
FROM totals JOIN star_products USING (product_id) QUALIFY position <= 5
