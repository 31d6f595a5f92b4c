WITH residuals AS (
    SELECT building_id, trigger_date, device_id, tag_id, metric, ts, value, fitted,
        if(abs(value - fitted) < 1e-8, 0, abs(value - fitted)) AS residual
    FROM {fitted_values} SEMI JOIN {regular_tags} USING (building_id, trigger_date, device_id, tag_id)
),
thresholds AS (
    SELECT building_id, trigger_date, device_id, tag_id,
        quantile_cont(residual, 0.75) AS threshold1, quantile_cont(residual, 0.9) AS threshold2
    FROM residuals GROUP BY ALL
)
SELECT *, (threshold1 - residual < 1e-8)::INT + (threshold2 - residual < 1e-8)::INT AS risk_index
FROM residuals
JOIN thresholds USING (building_id, trigger_date, device_id, tag_id)
