-- The elements of the readable files, numbered in order of arrival.
SELECT *, row_number() OVER (ORDER BY received_at, file_id, position) AS arrival
FROM (SELECT file_id, received_at, unnest(elements) AS document, generate_subscripts(elements, 1)::INT AS position
      FROM (SELECT *, json_extract(document, '$[*]') AS elements
            FROM {{strict_json file_texts}} WHERE json_type(document) = 'ARRAY'))
