WITH complete AS (
    SELECT * FROM device_tags JOIN {metric_names} USING (tag_name)
    WHERE customer_id IS NOT NULL AND device_id IS NOT NULL AND tag_id IS NOT NULL
),
listed AS (SELECT customer_id, device_id, tag_name, tag_id, count(*) AS copies FROM device_tags GROUP BY ALL)
SELECT *,
    CASE
        WHEN customer_id IS NULL OR device_id IS NULL OR tag_name IS NULL OR tag_id IS NULL THEN 'incomplete'
        WHEN tag_id NOT IN (SELECT tag_id FROM sensor_tags) THEN 'unknown_tag'
        WHEN tag_id NOT IN (SELECT tag_id FROM sensor_tags WHERE tag_type = 2) THEN 'other_type'
        WHEN NOT EXISTS (FROM building_hierarchy h WHERE h.customer_id = listed.customer_id) THEN 'no_building'
        WHEN tag_name IN (SELECT tag_name FROM complete WHERE metric = '') THEN 'empty_metric'
        WHEN (
            SELECT count(DISTINCT metric) FROM complete c
            WHERE c.tag_id = listed.tag_id AND c.device_id = listed.device_id
        ) > 1 THEN 'several_metrics'
        WHEN (SELECT count(DISTINCT device_id) FROM complete c WHERE c.tag_id = listed.tag_id) > 1
            THEN 'several_devices'
        ELSE 'ok'
    END AS finding
FROM listed
