WITH fresh AS (
    SELECT *
    FROM {masked_observations(job_readings=next_week_readings)}
    JOIN {reading_thresholds} USING (building_id, trigger_date, device_id, tag_id)
    WHERE value IS NOT NULL
),
judged AS (
    SELECT building_id, trigger_date, device_id, tag_id, metric, ts, value, threshold1, threshold2,
        if(abs(sum(weight)) < 1e-8, 0, sum(weight)) AS expected
    FROM (
        SELECT *, unnest([
            'intercept', if(isodow(ts) <= 5, 'workday', NULL), 'month_' || month(ts), 'day_' || day(ts),
            'hour_' || hour(ts), 'minute_' || minute(ts), 'weekday_' || (isodow(ts) - 1)
        ]) AS term
        FROM fresh
    )
    JOIN {calendar_models} USING (building_id, trigger_date, device_id, tag_id, term)
    GROUP BY ALL
)
SELECT building_id, trigger_date, device_id, tag_id, metric, ts, value, expected,
    if(abs(value - expected) < 1e-8, 0, abs(value - expected)) AS residual,
    (threshold1 - residual < 1e-8)::INT + (threshold2 - residual < 1e-8)::INT AS risk_index
FROM judged
