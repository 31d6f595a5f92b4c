SELECT building_id, trigger_date, device_id, tag_id, count(*) AS n_rows, avg(value - expected) AS bias,
    count(*) FILTER (residual - threshold2 > 1e-8) / count(*) AS high_share, high_share > 0.5 AS is_stale
FROM {score_new_readings}
JOIN {reading_thresholds} USING (building_id, trigger_date, device_id, tag_id)
GROUP BY building_id, trigger_date, device_id, tag_id
