WITH listed AS (
    SELECT building_id, trigger_date, count(DISTINCT device_id) AS devices,
        count(DISTINCT (device_id, tag_id)) AS tags
    FROM {job_tags} GROUP BY ALL
),
jobs AS (
    SELECT job_id, true AS runs, devices, tags, reported, fitted, regular
    FROM {job_windows}
    LEFT JOIN listed USING (building_id, trigger_date)
    LEFT JOIN (SELECT building_id, trigger_date, count(*) AS reported FROM {job_readings} GROUP BY ALL)
        USING (building_id, trigger_date)
    LEFT JOIN (SELECT building_id, trigger_date, count(*) AS fitted FROM {fit_scores} GROUP BY ALL)
        USING (building_id, trigger_date)
    LEFT JOIN (SELECT building_id, trigger_date, count(*) AS regular FROM {regular_tags} GROUP BY ALL)
        USING (building_id, trigger_date)
)
SELECT job_id, building_id, trigger_date,
    CASE
        WHEN start_date >= trigger_date THEN 'invalid'
        WHEN runs IS NULL THEN 'superseded'
        WHEN tags IS NULL THEN 'no_tags'
        WHEN reported IS NULL THEN 'no_readings'
        WHEN regular IS NULL THEN 'no_regular_tags'
        ELSE 'ok'
    END AS status,
    coalesce(devices, 0) AS n_devices, coalesce(tags, 0) AS n_tags, coalesce(reported, 0) AS n_readings,
    coalesce(fitted, 0) AS n_fitted, coalesce(regular, 0) AS n_regular
FROM curve_jobs
LEFT JOIN jobs USING (job_id)
