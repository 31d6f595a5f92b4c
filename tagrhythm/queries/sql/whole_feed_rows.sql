-- Every usable reading as a training row, in one series per tag.
SELECT 0::BIGINT AS building_id, DATE '1970-01-01' AS trigger_date, 0::BIGINT AS device_id, tag_id,
    '' AS metric, ts, value, true AS is_train
FROM {usable_readings}
