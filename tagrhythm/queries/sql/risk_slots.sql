WITH means AS (
    SELECT building_id, trigger_date, device_id, tag_id, r2_train, weekday, strftime(ts, '%H:%M:%S') AS slot,
        if(abs(avg(value)) < 1e-8, 0, avg(value)) AS actual,
        if(abs(avg(fitted)) < 1e-8, 0, avg(fitted)) AS expected
    FROM (SELECT *, unnest([-1, isodow(ts) - 1])::INT AS weekday FROM {fitted_values})
    JOIN {regular_tags} USING (building_id, trigger_date, device_id, tag_id)
    GROUP BY ALL
),
residuals AS (
    SELECT *, if(weekday = -1, 'daily', 'weekly') AS curve,
        if(abs(actual - expected) < 1e-8, 0, abs(actual - expected)) AS residual
    FROM means
),
thresholds AS (
    SELECT building_id, trigger_date, device_id, tag_id, curve,
        quantile_cont(residual, 0.75) AS threshold1, quantile_cont(residual, 0.9) AS threshold2
    FROM residuals GROUP BY ALL
)
SELECT *, (threshold1 - residual < 1e-8)::INT + (threshold2 - residual < 1e-8)::INT AS risk_index
FROM residuals
JOIN thresholds USING (building_id, trigger_date, device_id, tag_id, curve)
