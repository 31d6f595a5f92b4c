SELECT building_id, trigger_date, device_id,
    count(DISTINCT ts) AS n_timestamps,
    count(DISTINCT (tag_id, metric)) AS n_pairs,
    if(
        bool_or(metric = '负载率'),
        3 - count(DISTINCT metric) FILTER (metric IN ('三相电流不平衡', '系统电流谐波', '电流谐波')),
        0
    )::INT AS n_absent,
    n_timestamps * (n_pairs + n_absent) AS gate_rows,
    gate_rows > 100 AS passed
FROM {job_readings}
GROUP BY building_id, trigger_date, device_id
