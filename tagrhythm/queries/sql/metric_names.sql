SELECT DISTINCT tag_name,
    regexp_replace(tag_name, '[!#-~！]', '', 'g') AS stripped,
    regexp_replace(
        regexp_replace(stripped, '[（），]', ' ', 'g'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
    ) AS metric
FROM device_tags
WHERE tag_name IS NOT NULL
