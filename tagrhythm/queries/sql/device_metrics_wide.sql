SELECT building_id, trigger_date, device_id, ts,
    max(value) FILTER (metric = '负载率') AS load_rate,
    max(value) FILTER (metric = '三相电流不平衡') AS imbalance,
    max(value) FILTER (metric = '系统电流谐波') AS system_harmonics,
    max(value) FILTER (metric = '电流谐波') AS harmonics,
    max(value) FILTER (metric = '绕组温度') AS winding_temp,
    max(value) FILTER (metric = '环境温度') AS ambient_temp
FROM {masked_observations}
GROUP BY ALL
