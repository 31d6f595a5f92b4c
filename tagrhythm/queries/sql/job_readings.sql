SELECT building_id, trigger_date, device_id, tag_id, metric, ts, value
FROM {job_tags}
JOIN {job_windows} USING (building_id, trigger_date)
JOIN {usable_readings} USING (tag_id)
WHERE epoch_s >= start_s AND epoch_s < end_s
