SELECT tag_id, epoch_s, value, timezone('Asia/Shanghai', to_timestamp(epoch_s)) AS ts
FROM {ingest_payloads}
WHERE value IS NOT NULL
