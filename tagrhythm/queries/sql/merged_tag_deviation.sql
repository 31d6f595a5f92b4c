WITH merged AS (
    SELECT building_id, trigger_date, device_id, metric, count(DISTINCT tag_id) AS n_tags
    FROM {job_readings} GROUP BY ALL HAVING n_tags > 1
),
own AS (SELECT building_id, trigger_date, device_id, tag_id, metric, ts, avg(value) AS mean FROM {job_readings} GROUP BY ALL)
SELECT building_id, trigger_date, device_id, tag_id, metric, n_tags, count(*) AS n_timestamps,
    avg(abs(mean - value)) AS mean_deviation, max(abs(mean - value)) AS max_deviation
FROM own
JOIN merged USING (building_id, trigger_date, device_id, metric)
JOIN {aligned_metrics} USING (building_id, trigger_date, device_id, metric, ts)
GROUP BY ALL
