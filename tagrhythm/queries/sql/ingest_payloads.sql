SELECT e.*, fetched_s
FROM {payload_elements} e
JOIN {payload_outcomes} USING (payload_id)
JOIN reading_payloads USING (payload_id)
WHERE status = 'ok'
