SELECT tag_id, epoch_s, value, received_s, timezone('Asia/Shanghai', to_timestamp(epoch_s)) AS ts,
    epoch_s - (epoch_s % 900 + 900) % 900 AS slot_s
FROM readings
WHERE isfinite(value)
