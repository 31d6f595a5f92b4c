WITH scores AS (SELECT *, r2_train - 0.5 > 1e-8 AS regular FROM {fit_scores}),
later AS (SELECT * FROM scores JOIN {job_pairs} USING (building_id, trigger_date)),
earlier AS (
    SELECT * FROM (SELECT * RENAME (trigger_date AS previous_date) FROM scores)
    JOIN {job_pairs} USING (building_id, previous_date)
)
SELECT building_id, trigger_date, device_id, tag_id, previous_date,
    CASE WHEN earlier.regular AND later.regular THEN 'kept' WHEN later.regular THEN 'gained' ELSE 'lost' END
        AS status,
    earlier.r2_train AS old_r2, later.r2_train AS new_r2
FROM earlier
FULL JOIN later USING (building_id, trigger_date, device_id, tag_id, previous_date)
WHERE earlier.regular OR later.regular
