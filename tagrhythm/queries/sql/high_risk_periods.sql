WITH numbered AS (
    SELECT *,
        count(*) FILTER (risk_index < 2) OVER (
            PARTITION BY building_id, trigger_date, device_id, tag_id ORDER BY weekday, slot
        ) AS run
    FROM {risk_slots} WHERE curve = 'weekly'
)
SELECT building_id, trigger_date, device_id, tag_id,
    min(weekday) AS first_weekday, first(slot ORDER BY weekday, slot) AS first_time,
    max(weekday) AS last_weekday, last(slot ORDER BY weekday, slot) AS last_time,
    count(*) AS n_slots, max(residual) AS max_residual
FROM numbered
WHERE risk_index = 2
GROUP BY building_id, trigger_date, device_id, tag_id, run
