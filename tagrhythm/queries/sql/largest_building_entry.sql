SELECT 1 AS job_id, building_id, min(start_date) AS start_date, max(trigger_date) + 7 AS trigger_date
FROM {job_windows}
WHERE building_id = (
    SELECT building_id FROM {job_tags} GROUP BY ALL ORDER BY count(DISTINCT tag_id) DESC, building_id LIMIT 1
)
GROUP BY building_id
