SELECT building_id, trigger_date, device_id, tag_id, metric, customer_id
FROM {job_windows}
JOIN building_hierarchy USING (building_id)
JOIN {analysed_catalog} USING (customer_id)
