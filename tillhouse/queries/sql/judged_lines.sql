-- Each line with its status.
SELECT line_id, received_at, document,
       CASE WHEN json_type(document) = 'OBJECT' THEN 'record'
            WHEN regexp_full_match(coalesce(text, ''), '[\s\v]*') THEN 'blank'
            ELSE 'malformed' END AS status
FROM {{strict_json line_texts}}
