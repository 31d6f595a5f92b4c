SELECT building_id, trigger_date, device_id, tag_id,
    CASE
        WHEN reported IS NULL THEN 'no_readings'
        WHEN NOT passed THEN 'small_device'
        WHEN n_train IS NULL THEN 'too_few_rows'
        WHEN NOT coalesce(r2_train - 0.5 > 1e-8, false) THEN 'irregular'
        WHEN NOT coalesce(r2_test - 0.5 > 1e-8, false) THEN 'regular_unconfirmed'
        ELSE 'regular'
    END AS outcome,
    r2_train, r2_test
FROM (SELECT DISTINCT building_id, trigger_date, device_id, tag_id FROM {job_tags})
LEFT JOIN (SELECT DISTINCT building_id, trigger_date, device_id, tag_id, true AS reported FROM {job_readings})
    USING (building_id, trigger_date, device_id, tag_id)
LEFT JOIN {device_gate} USING (building_id, trigger_date, device_id)
LEFT JOIN {fit_scores} USING (building_id, trigger_date, device_id, tag_id)
