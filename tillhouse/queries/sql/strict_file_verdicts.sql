-- Whether each delivered file would survive an all-or-nothing load, and what would stop it.
WITH records AS (
    SELECT *, count(transaction_id) OVER (PARTITION BY file_id, transaction_id) AS copies,
              count(DISTINCT (product_name, category, price)) OVER (PARTITION BY file_id, product_id) AS versions
    FROM {{typed_records json_records file_elements}}
), files AS (
    SELECT file_id, CASE WHEN json_type(document) IS DISTINCT FROM 'ARRAY' THEN 'unreadable'
                         WHEN json_array_length(document) = 0 THEN 'empty' ELSE 'read' END AS status
    FROM {{strict_json file_texts}}
)
SELECT file_id, status, count(position) AS records,
       count(position) FILTER (transaction_id IS NULL) AS missing_ids,
       count(*) FILTER (copies > 1) AS repeated_ids,
       count(*) FILTER (is_too_long OR is_out_of_range) AS oversized,
       count(DISTINCT product_id) FILTER (versions > 1) AS product_conflicts,
       status = 'read' AND missing_ids = 0 AND repeated_ids = 0 AND oversized = 0 AS wide_loads,
       wide_loads AND product_conflicts = 0 AS star_loads
FROM files LEFT JOIN records USING (file_id) GROUP BY file_id, status
