WITH conflicts AS (
    SELECT tag_id, epoch_s, true AS conflicting FROM {usable_readings}
    GROUP BY tag_id, epoch_s HAVING count(DISTINCT value) > 1
)
SELECT tag_id, count(*) AS n_rows,
    count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (NOT isfinite(value)) AS n_not_finite,
    count(*) - count(DISTINCT epoch_s) AS n_repeats,
    count(DISTINCT epoch_s) FILTER (conflicting) AS n_conflicts,
    count(*) FILTER (epoch_s % 900 <> 0) AS n_off_grid,
    count(*) FILTER (received_s - epoch_s > 3600) AS n_late,
    min(epoch_s) AS first_s, max(epoch_s) AS last_s
FROM readings
LEFT JOIN conflicts USING (tag_id, epoch_s)
GROUP BY ALL
