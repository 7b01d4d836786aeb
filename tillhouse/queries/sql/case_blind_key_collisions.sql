-- Ids and regions that differ only in case, accents or padding, and the usual spelling of each.
WITH counted AS (
    SELECT field, spelling, count(*) AS records
    FROM (UNPIVOT (SELECT transaction_id, customer_id, product.id AS product_id, region FROM sale_feed)
          ON COLUMNS(*) INTO NAME field VALUE spelling)
    GROUP BY ALL
)
SELECT *, count(*) OVER alike AS spellings, first(spelling ORDER BY records DESC, spelling) OVER alike AS usual_spelling
FROM counted WINDOW alike AS (PARTITION BY field, lower(strip_accents(trim(spelling, ' ')))) QUALIFY spellings > 1
