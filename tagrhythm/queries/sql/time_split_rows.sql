SELECT building_id, trigger_date, device_id, tag_id, metric, ts, value,
    row_number() OVER (series ORDER BY ts DESC, metric DESC) > (3 * count(*) OVER series + 9) // 10 AS is_train
FROM {model_rows}
WINDOW series AS (PARTITION BY building_id, trigger_date, device_id, tag_id)
