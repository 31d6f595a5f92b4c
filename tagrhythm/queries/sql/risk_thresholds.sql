SELECT building_id, trigger_date, device_id, tag_id, curve, threshold1, threshold2,
    count(*) FILTER (risk_index = 0) AS n_low,
    count(*) FILTER (risk_index = 1) AS n_medium,
    count(*) FILTER (risk_index = 2) AS n_high
FROM {risk_slots}
GROUP BY ALL
