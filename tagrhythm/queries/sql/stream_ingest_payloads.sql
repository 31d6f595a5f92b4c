SELECT * FROM {ingest_payloads}
