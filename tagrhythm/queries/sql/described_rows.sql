SELECT *,
    concat_ws(
        ',', if(isodow(ts) <= 5, 'workday', NULL), 'month_' || month(ts), 'day_' || day(ts),
        'hour_' || hour(ts), 'minute_' || minute(ts), 'weekday_' || (isodow(ts) - 1)
    ) AS active
FROM {model_rows}
