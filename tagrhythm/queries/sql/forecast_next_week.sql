WITH steps AS (
    SELECT *, unnest(range(trigger_date::TIMESTAMP, trigger_date + INTERVAL 7 DAY, INTERVAL 15 MINUTE)) AS ts
    FROM {regular_tags}
)
SELECT building_id, trigger_date, device_id, tag_id, ts,
    if(abs(sum(weight)) < 1e-8, 0, sum(weight)) AS forecast
FROM (
    SELECT *, unnest([
        'intercept', if(isodow(ts) <= 5, 'workday', NULL), 'month_' || month(ts), 'day_' || day(ts),
        'hour_' || hour(ts), 'minute_' || minute(ts), 'weekday_' || (isodow(ts) - 1)
    ]) AS term
    FROM steps
)
JOIN {calendar_models} USING (building_id, trigger_date, device_id, tag_id, term)
GROUP BY ALL
