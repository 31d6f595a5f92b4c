WITH elements AS (
    SELECT payload_id, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS element_no
    FROM (SELECT payload_id, json_extract(if(json_valid(payload), payload, '[]'), '$[*]') AS items FROM reading_payloads)
),
fields AS (
    SELECT payload_id, element_no,
        (item -> '$.TagId')::VARCHAR AS tag, (item -> '$.Time')::VARCHAR AS time, item ->> '$.Value' AS text
    FROM elements
)
SELECT payload_id, element_no::INT AS element_no,
    if(regexp_full_match(tag, '-?[0-9]+'), try_cast(tag AS BIGINT), NULL) AS tag_id,
    if(regexp_full_match(time, '-?[0-9]+'), try_cast(time AS BIGINT), NULL) AS epoch_s,
    if(
        regexp_full_match(text, ' *-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(text AS DOUBLE)),
        try_cast(text AS DOUBLE),
        NULL
    ) AS value
FROM fields
