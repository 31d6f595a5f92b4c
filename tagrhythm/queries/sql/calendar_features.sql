SELECT building_id, trigger_date, device_id, tag_id, metric, ts, value AS label,
    year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day,
    hour(ts)::INT AS hour, minute(ts)::INT AS minute,
    (isodow(ts) - 1)::INT AS weekday, (isodow(ts) <= 5)::INT AS workday,
    strftime(ts, '%H:%M:%S') AS slot, active
FROM {described_rows}
