WITH numbered AS (
    SELECT *, 15 - value > 1e-8 AS is_low,
        count(*) FILTER (NOT is_low) OVER (PARTITION BY building_id, trigger_date, device_id ORDER BY ts) AS run
    FROM {aligned_metrics} WHERE metric = '负载率'
)
SELECT building_id, trigger_date, device_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_timestamps,
    count(*) FILTER (n_readings = 0) AS n_filled, avg(value) AS mean_load
FROM numbered
WHERE is_low
GROUP BY building_id, trigger_date, device_id, run
