SELECT building_id, trigger_date, device_id, tag_id, metric, ts, value,
    row_number() OVER (series ORDER BY md5('42|' || strftime(ts, '%Y-%m-%d %H:%M:%S')), metric)
        > (3 * count(*) OVER series + 9) // 10 AS is_train
FROM {masked_observations}
JOIN {device_gate} USING (building_id, trigger_date, device_id)
WHERE passed AND value IS NOT NULL
WINDOW series AS (PARTITION BY building_id, trigger_date, device_id, tag_id)
QUALIFY count(*) OVER series > 1
