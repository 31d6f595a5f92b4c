WITH measured AS (
    SELECT building_id, trigger_date, device_id, tag_id, time_bucket(INTERVAL 15 MINUTE, ts) AS ts,
        count(*) AS n, avg(value) AS mean
    FROM {regular_tags} JOIN {own_readings} USING (building_id, trigger_date, tag_id)
    GROUP BY ALL
),
steps AS (
    SELECT building_id, trigger_date, device_id, tag_id,
        unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts
    FROM measured GROUP BY building_id, trigger_date, device_id, tag_id
),
modelled AS (
    SELECT building_id, trigger_date, device_id, tag_id, ts, sum(weight) AS expected
    FROM (
        SELECT *, unnest([
            'intercept', if(isodow(ts) <= 5, 'workday', NULL), 'month_' || month(ts), 'day_' || day(ts),
            'hour_' || hour(ts), 'minute_' || minute(ts), 'weekday_' || (isodow(ts) - 1)
        ]) AS term
        FROM steps
    )
    JOIN {calendar_models} USING (building_id, trigger_date, device_id, tag_id, term)
    GROUP BY ALL
),
flanked AS (
    SELECT *, if(n > 0, [epoch(ts), mean - expected], NULL) AS point,
        last_value(point IGNORE NULLS) OVER (series ORDER BY ts) AS a,
        last_value(point IGNORE NULLS) OVER (series ORDER BY ts DESC) AS b
    FROM modelled LEFT JOIN measured USING (building_id, trigger_date, device_id, tag_id, ts)
    WINDOW series AS (PARTITION BY building_id, trigger_date, device_id, tag_id)
)
SELECT building_id, trigger_date, device_id, tag_id, ts, coalesce(n, 0) AS n_readings, expected,
    coalesce(mean, expected + a[2] + (b[2] - a[2]) * (epoch(ts) - a[1]) / (b[1] - a[1])) AS value
FROM flanked
