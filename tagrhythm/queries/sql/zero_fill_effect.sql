SELECT building_id, trigger_date, device_id, tag_id,
    filled.n_train - coalesce(measured.n_train, 0) AS n_filled,
    coalesce(measured.n_train, 0) AS n_measured,
    filled.r2_train AS r2_filled,
    measured.r2_train AS r2_measured,
    coalesce(r2_filled - 0.5 > 1e-8, false) <> coalesce(r2_measured - 0.5 > 1e-8, false) AS flips
FROM {fit_scores} filled
LEFT JOIN {fit_scores(model_rows=measured_training_rows)} measured
    USING (building_id, trigger_date, device_id, tag_id)
