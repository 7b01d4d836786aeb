-- The records that are one sale through chains of shared ids or equal content, and the survivor of each.
SELECT record_id, least_member AS cluster_id, count(*) OVER same_sale AS cluster_size,
       arrival = max(arrival) OVER same_sale AS is_survivor
FROM {{feed_records}} JOIN {{least_connected sale_links}} ON record_id = member
WINDOW same_sale AS (PARTITION BY least_member)
