-- The source's text as a JSON document, or null. DuckDB also accepts trailing commas, NaN and Infinity.
SELECT *,
       CASE WHEN json_valid(text)
             AND NOT regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
            THEN try_cast(text AS JSON) END AS document
FROM {{source}}
