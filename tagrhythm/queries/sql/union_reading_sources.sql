SELECT 'stored' AS source, tag_id, epoch_s, if(isfinite(value), value, NULL) AS value, received_s
FROM readings
UNION ALL BY NAME
SELECT 'fetched' AS source, tag_id, epoch_s, value, payload_id, fetched_s
FROM {ingest_payloads}
