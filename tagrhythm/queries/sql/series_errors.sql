SELECT building_id, trigger_date, device_id, tag_id, ts, avg(modelled.value - fitted) AS miss
FROM {fitted_values} modelled
JOIN {aligned_metrics} USING (building_id, trigger_date, device_id, metric, ts)
SEMI JOIN {regular_tags} USING (building_id, trigger_date, device_id, tag_id)
WHERE n_readings > 0
GROUP BY ALL
