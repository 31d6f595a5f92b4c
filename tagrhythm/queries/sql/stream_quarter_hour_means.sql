SELECT tag_id, slot_s, count(*) AS n_readings, avg(value) AS mean_value
FROM {usable_readings}
WHERE received_s - epoch_s <= 86400
GROUP BY ALL
