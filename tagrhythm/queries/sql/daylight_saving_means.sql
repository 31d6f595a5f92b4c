SELECT tag_id, timezone('Europe/Berlin', to_timestamp(epoch_s)) AS ts, avg(value) AS value,
    count(*) AS n_readings, count(DISTINCT epoch_s)::INT AS n_instants
FROM readings
WHERE isfinite(value)
GROUP BY ALL
