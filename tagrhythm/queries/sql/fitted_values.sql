WITH predictions AS (
    SELECT building_id, trigger_date, device_id, tag_id, active, sum(weight) AS fitted
    FROM (
        SELECT DISTINCT building_id, trigger_date, device_id, tag_id, active,
            unnest(string_split('intercept,' || active, ',')) AS term
        FROM {described_rows}
    )
    JOIN {calendar_models} USING (building_id, trigger_date, device_id, tag_id, term)
    GROUP BY ALL
)
SELECT building_id, trigger_date, device_id, tag_id, metric, ts, is_train, value,
    if(abs(fitted) < 1e-8, 0, fitted) AS fitted
FROM {described_rows}
JOIN predictions USING (building_id, trigger_date, device_id, tag_id, active)
