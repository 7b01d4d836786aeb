-- Every key path and value type in the JSON log, for spotting drift that a fixed layout hides.
WITH RECURSIVE members (line_id, path, value) AS (
    SELECT line_id, NULL::VARCHAR, document FROM {{judged_lines}} WHERE status = 'record'
    UNION ALL
    SELECT line_id, concat_ws('.', path, name), json_extract(value, '/' || replace(replace(name, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(value)) AS name FROM members WHERE json_type(value) = 'OBJECT')
)
SELECT path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(value)) END AS json_type,
       count(DISTINCT line_id) AS lines, min(line_id) AS first_line_id,
       path IN ('transaction_id', 'customer_id', 'product', 'product.id', 'product.name', 'product.category',
                'product.price', 'quantity', 'date', 'region') AS expected
FROM members WHERE path IS NOT NULL GROUP BY ALL
