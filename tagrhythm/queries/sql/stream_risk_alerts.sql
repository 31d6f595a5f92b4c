WITH terms AS (
    SELECT *, lead(end_s) OVER (PARTITION BY building_id ORDER BY end_s) AS next_end_s FROM {job_windows}
),
live AS (
    SELECT DISTINCT building_id, trigger_date, device_id, tag_id, epoch_s, ts, value, threshold2
    FROM {reading_thresholds}
    JOIN terms USING (building_id, trigger_date)
    JOIN {usable_readings} USING (tag_id)
    WHERE epoch_s >= end_s AND coalesce(epoch_s < next_end_s, true)
),
judged AS (
    SELECT building_id, trigger_date, device_id, tag_id, epoch_s, value, threshold2,
        if(abs(sum(weight)) < 1e-8, 0, sum(weight)) AS expected
    FROM (
        SELECT *, unnest([
            'intercept', if(isodow(ts) <= 5, 'workday', NULL), 'month_' || month(ts), 'day_' || day(ts),
            'hour_' || hour(ts), 'minute_' || minute(ts), 'weekday_' || (isodow(ts) - 1)
        ]) AS term
        FROM live
    )
    JOIN {calendar_models} USING (building_id, trigger_date, device_id, tag_id, term)
    GROUP BY ALL
)
SELECT building_id, trigger_date, device_id, tag_id, epoch_s, max(expected) AS expected,
    max(if(abs(value - expected) < 1e-8, 0, abs(value - expected))) AS residual, threshold2
FROM judged
WHERE threshold2 - abs(value - expected) < 1e-8
GROUP BY ALL
