SELECT building_id, trigger_date, device_id, ts,
    unnest(['load_rate', 'imbalance', 'system_harmonics', 'harmonics', 'winding_temp', 'ambient_temp'])
        AS column_name,
    unnest([load_rate, imbalance, system_harmonics, harmonics, winding_temp, ambient_temp]) AS value
FROM {device_metrics_wide}
