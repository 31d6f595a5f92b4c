SELECT building_id, trigger_date, weekday, slot[1:2]::INT AS hour,
    count(DISTINCT (device_id, tag_id)) AS n_series,
    count(DISTINCT (device_id, tag_id)) FILTER (risk_index = 2) AS n_high_series,
    count(DISTINCT device_id) FILTER (risk_index = 2) AS n_high_devices,
    n_high_series / n_series AS high_share
FROM {risk_slots}
WHERE curve = 'weekly'
GROUP BY building_id, trigger_date, weekday, hour
