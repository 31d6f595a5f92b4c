WITH scores AS (
    SELECT building_id, trigger_date, device_id, tag_id, any_value(threshold2) / avg(abs(actual)) AS score
    FROM {risk_slots} WHERE curve = 'daily' GROUP BY ALL HAVING avg(abs(actual)) > 0
)
SELECT building_id, trigger_date,
    (row_number() OVER (
        PARTITION BY building_id, trigger_date ORDER BY round(score, 6) DESC, tag_id, device_id
    ))::INT AS position,
    device_id, tag_id, score
FROM scores
QUALIFY position <= 5
