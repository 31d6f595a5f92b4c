WITH daily AS (SELECT * FROM {risk_slots} WHERE curve = 'daily'),
later AS (SELECT * FROM daily JOIN {job_pairs} USING (building_id, trigger_date)),
earlier AS (
    SELECT * FROM (SELECT * RENAME (trigger_date AS previous_date) FROM daily)
    JOIN {job_pairs} USING (building_id, previous_date)
)
SELECT building_id, trigger_date, device_id, tag_id, slot, previous_date,
    coalesce(earlier.risk_index, -1) AS old_index, coalesce(later.risk_index, -1) AS new_index
FROM earlier
FULL JOIN later USING (building_id, trigger_date, device_id, tag_id, slot, previous_date)
WHERE old_index <> new_index
