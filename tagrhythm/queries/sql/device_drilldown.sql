WITH own AS (
    SELECT building_id, trigger_date, device_id, tag_id, metric, ts, count(*) AS n, avg(value) AS own_value
    FROM {job_readings} GROUP BY ALL
)
SELECT building_id, trigger_date, device_id, tag_id, metric, ts, coalesce(n, 0) AS n_own, own_value, observed.value,
    CASE WHEN observed.value IS NULL THEN 'masked' WHEN n_readings = 0 THEN 'filled' ELSE 'measured' END AS origin,
    is_train, modelled.fitted, residual, risk_index
FROM {masked_observations} observed
JOIN {aligned_metrics} USING (building_id, trigger_date, device_id, metric, ts)
LEFT JOIN own USING (building_id, trigger_date, device_id, tag_id, metric, ts)
LEFT JOIN {fitted_values} modelled USING (building_id, trigger_date, device_id, tag_id, metric, ts)
LEFT JOIN {reading_risk_index} USING (building_id, trigger_date, device_id, tag_id, metric, ts)
WHERE device_id = (
    SELECT device_id FROM {job_tags} GROUP BY ALL ORDER BY count(DISTINCT tag_id) DESC, device_id LIMIT 1
)
