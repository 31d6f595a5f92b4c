SELECT tag_id, (isodow(ts) - 1)::INT AS weekday,
    strftime(time_bucket(INTERVAL 15 MINUTE, ts), '%H:%M:%S') AS slot,
    count(*) AS n_readings, avg(value) AS mean_value
FROM {usable_readings}
GROUP BY ALL
