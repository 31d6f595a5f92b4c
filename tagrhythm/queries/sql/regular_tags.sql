SELECT building_id, trigger_date, device_id, tag_id, r2_train, r2_test
FROM {fit_scores}
WHERE r2_train - 0.5 > 1e-8
