SELECT model_row.*
FROM {model_rows} model_row
JOIN {aligned_metrics} USING (building_id, trigger_date, device_id, metric, ts)
WHERE is_train AND n_readings > 0
