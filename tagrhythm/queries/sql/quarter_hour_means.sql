SELECT tag_id, slot_s, count(*) AS n_readings, avg(value) AS mean_value, min(value) AS min_value,
    max(value) AS max_value
FROM {usable_readings}
GROUP BY ALL
