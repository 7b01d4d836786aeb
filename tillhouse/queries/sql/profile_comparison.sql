-- How far the basic and the advanced profile disagree about each region's sales.
SELECT region, count(*) AS transactions,
       coalesce(sum(round(absolute_total, 2)), 0)::DECIMAL(22,2) AS basic_sales,
       coalesce(sum(total_value), 0)::DECIMAL(22,2) AS net_sales,
       coalesce(sum(total_value) FILTER (total_value > 0), 0)::DECIMAL(22,2) AS positive_sales,
       count(*) FILTER (round(absolute_total, 2) <> total_value) AS differing
FROM {{accepted_records advanced_records feed_records}} GROUP BY region
