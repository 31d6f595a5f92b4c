SELECT building_id, trigger_date, device_id, tag_id, metric,
    timezone('Asia/Shanghai', to_timestamp(slot_s)) AS ts, value
FROM {job_tags}
JOIN {job_windows} USING (building_id, trigger_date)
JOIN {usable_readings} USING (tag_id)
WHERE slot_s >= start_s AND slot_s < end_s
