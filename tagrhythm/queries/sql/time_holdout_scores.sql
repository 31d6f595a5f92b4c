SELECT building_id, trigger_date, device_id, tag_id, n_train, n_test, min(ts) AS first_test_ts, r2_train, r2_test
FROM {fit_scores(model_rows=time_split_rows)}
JOIN {time_split_rows} USING (building_id, trigger_date, device_id, tag_id)
WHERE NOT is_train
GROUP BY ALL
