WITH cells AS (
    SELECT building_id, trigger_date, device_id, metric, ts, avg(value) AS mean, count(*) AS n
    FROM {job_readings} GROUP BY ALL
)
SELECT building_id, trigger_date, device_id, metric, ts, coalesce(mean, 0) AS value, coalesce(n, 0) AS n_readings
FROM (SELECT DISTINCT building_id, trigger_date, device_id, ts FROM cells)
JOIN (SELECT DISTINCT building_id, trigger_date, device_id, metric FROM cells) USING (building_id, trigger_date, device_id)
LEFT JOIN cells USING (building_id, trigger_date, device_id, metric, ts)
