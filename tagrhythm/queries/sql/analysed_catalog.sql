SELECT DISTINCT customer_id, device_id, tag_id, metric
FROM device_tags
JOIN sensor_tags USING (tag_id)
JOIN {metric_names} USING (tag_name)
WHERE tag_type = 2 AND customer_id IS NOT NULL AND device_id IS NOT NULL
