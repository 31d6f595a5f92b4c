SELECT building_id, trigger_date,
    count(DISTINCT (device_id, tag_id)) FILTER (tag_id IS NOT NULL) AS n_series,
    count(*) FILTER (curve = 'daily') AS daily_rows,
    count(*) FILTER (curve = 'weekly') AS weekly_rows,
    count(*) FILTER (curve = 'daily' AND risk_index = 2) AS daily_high,
    count(*) FILTER (curve = 'weekly' AND risk_index = 2) AS weekly_high
FROM {job_windows}
LEFT JOIN {risk_slots} USING (building_id, trigger_date)
GROUP BY ALL
