SELECT building_id, trigger_date, device_id, tag_id, metric, ts, if(is_masked, NULL, value) AS value
FROM {masked_metrics}
JOIN (SELECT DISTINCT building_id, trigger_date, device_id, tag_id, metric FROM {job_readings})
    USING (building_id, trigger_date, device_id, metric)
