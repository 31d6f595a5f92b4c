SELECT cell.*, rate.n_readings = 0 AS load_is_filled,
    coalesce(cell.metric IN ('三相电流不平衡', '系统电流谐波', '电流谐波') AND 15 - rate.value > 1e-8, false) AS is_masked
FROM {aligned_metrics} cell
LEFT JOIN (SELECT * FROM {aligned_metrics} WHERE metric = '负载率') rate
    USING (building_id, trigger_date, device_id, ts)
