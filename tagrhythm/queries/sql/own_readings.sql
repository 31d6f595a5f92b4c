SELECT building_id, trigger_date, tag_id, ts, value
FROM (SELECT DISTINCT building_id, trigger_date, tag_id FROM {job_tags})
JOIN {job_windows} USING (building_id, trigger_date)
JOIN {usable_readings} USING (tag_id)
WHERE epoch_s >= start_s AND epoch_s < end_s
