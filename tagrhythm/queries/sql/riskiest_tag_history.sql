SELECT building_id, trigger_date, device_id, tag_id, ts::DATE AS local_date, count(*) AS n_rows,
    count(*) FILTER (risk_index = 2) AS n_high, avg(value) AS mean_value, avg(fitted) AS mean_fitted,
    max(residual) AS max_residual
FROM {reading_risk_index}
JOIN {riskiest_tags} USING (building_id, trigger_date, device_id, tag_id)
WHERE position = 1
GROUP BY ALL
