SELECT building_id, trigger_date, device_id, metric, count(*) AS n_cells,
    count(*) FILTER (n_readings = 0) AS n_filled,
    count(*) FILTER (n_readings > 1) AS n_averaged,
    count(*) FILTER (is_masked) AS n_masked,
    count(*) FILTER (is_masked AND load_is_filled) AS n_masked_by_gap
FROM {masked_metrics}
GROUP BY ALL
