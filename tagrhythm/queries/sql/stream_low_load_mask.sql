WITH channels AS (SELECT DISTINCT device_id, tag_id, metric FROM {analysed_catalog}),
means AS (
    SELECT device_id, metric, epoch_s, avg(value) AS mean
    FROM {usable_readings} JOIN channels USING (tag_id) GROUP BY ALL
)
SELECT device_id, target.metric, epoch_s,
    if(has_load, coalesce(rate.mean, 0), NULL) AS load_rate,
    if(15 - load_rate > 1e-8, NULL, target.mean) AS value
FROM means target
JOIN (SELECT device_id, bool_or(metric = '负载率') AS has_load FROM channels GROUP BY ALL) USING (device_id)
LEFT JOIN (SELECT * FROM means WHERE metric = '负载率') rate USING (device_id, epoch_s)
WHERE target.metric IN ('三相电流不平衡', '系统电流谐波', '电流谐波')
