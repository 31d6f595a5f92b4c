WITH pairs AS (
    SELECT building_id, trigger_date, a.device_id, a.tag_id, b.device_id AS other_device_id, b.tag_id AS other_tag_id,
        count(*) AS n_common, corr(a.miss, b.miss) AS correlation
    FROM {series_errors} a JOIN {series_errors} b USING (building_id, trigger_date, ts)
    WHERE a.device_id <> b.device_id AND a.tag_id <> b.tag_id
    GROUP BY ALL
    HAVING count(*) > 100 AND least(stddev_pop(a.miss), stddev_pop(b.miss)) > 1e-8
)
SELECT building_id, trigger_date, device_id, tag_id,
    (row_number() OVER (
        PARTITION BY building_id, trigger_date, device_id, tag_id
        ORDER BY round(abs(correlation), 6) DESC, other_tag_id, other_device_id
    ))::INT AS position,
    other_device_id, other_tag_id, n_common, correlation
FROM pairs
QUALIFY position <= 3
