WITH windows AS (
    SELECT DISTINCT building_id, trigger_date, tag_id, start_s, end_s
    FROM {job_tags} JOIN {job_windows} USING (building_id, trigger_date)
),
points AS (
    SELECT building_id, trigger_date, tag_id, unnest([start_s, end_s]) AS point_s FROM windows
    UNION
    SELECT building_id, trigger_date, tag_id, epoch_s
    FROM windows JOIN {usable_readings} USING (tag_id) WHERE epoch_s >= start_s AND epoch_s < end_s
)
SELECT building_id, trigger_date, tag_id, point_s AS gap_from_s,
    lead(point_s) OVER (PARTITION BY building_id, trigger_date, tag_id ORDER BY point_s) AS gap_to_s,
    gap_to_s - gap_from_s AS gap_seconds
FROM points
QUALIFY gap_seconds > 3600
