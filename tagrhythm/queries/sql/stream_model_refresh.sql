SELECT tag_id, n_train AS n_readings,
    max(weight) FILTER (term = 'intercept') AS intercept,
    coalesce(max(weight) FILTER (term = 'workday'), 0) AS workday_weight,
    r2_train AS r2, r2_train - 0.5 > 1e-8 AS is_regular
FROM {fit_scores(model_rows=whole_feed_rows)}
JOIN {calendar_models(model_rows=whole_feed_rows)} USING (tag_id)
WHERE n_train > 1
GROUP BY ALL
