-- The fields of each JSON document in the source.
SELECT * EXCLUDE (document),
       document ->> '$.transaction_id' AS transaction_id,
       document ->> '$.customer_id' AS customer_id,
       document ->> '$.product.id' AS product_id,
       document ->> '$.product.name' AS product_name,
       document ->> '$.product.category' AS category,
       document ->> '$.product.price' AS price_text,
       CASE WHEN try_cast(document ->> '$.quantity' AS DECIMAL(38,18)) % 1 = 0
            THEN try_cast(try_cast(document ->> '$.quantity' AS DECIMAL(38,18)) AS BIGINT) END AS raw_quantity,
       document ->> '$.date' AS date,
       document ->> '$.region' AS region
FROM {{source}}
