WITH neighbourhoods AS (
    SELECT tag_id, epoch_s, value,
        list(value) OVER (PARTITION BY tag_id ORDER BY epoch_s ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING) AS around
    FROM {stream_latest_readings}
    WHERE tag_id IN (SELECT tag_id FROM sensor_tags WHERE tag_type = 2)
),
centred AS (
    SELECT *, list_median(around) AS median FROM neighbourhoods
)
SELECT tag_id, epoch_s, value, median, list_median([abs(other - median) FOR other IN around]) AS spread,
    abs(value - median) - 10 * spread > 1e-8 AS is_spike
FROM centred
