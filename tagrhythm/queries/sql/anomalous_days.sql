SELECT building_id, trigger_date, device_id, ts::DATE AS local_date, count(DISTINCT tag_id) AS n_series,
    count(*) AS n_rows, count(*) FILTER (residual - threshold2 > 1e-8) AS n_high
FROM {reading_risk_index}
GROUP BY ALL
HAVING n_high > n_rows / 3
