WITH counts AS (
    SELECT payload_id, count(*) AS n, count(value) AS usable,
        count(*) FILTER (e.tag_id <> p.tag_id OR epoch_s < from_s OR epoch_s >= to_s) AS stray,
        bool_or(e.tag_id IS NULL OR epoch_s IS NULL) AS spoilt
    FROM {payload_elements} e JOIN reading_payloads p USING (payload_id) GROUP BY ALL
)
SELECT payload_id,
    CASE
        WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'missing'
        WHEN json_type(if(json_valid(payload), payload, '0')) <> 'ARRAY' OR spoilt THEN 'malformed'
        WHEN n IS NULL THEN 'empty'
        ELSE 'ok'
    END AS status,
    if(status = 'ok', n, 0) AS n_elements,
    if(status = 'ok', usable, 0) AS n_values,
    if(status = 'ok', stray, 0) AS n_stray
FROM reading_payloads
LEFT JOIN counts USING (payload_id)
