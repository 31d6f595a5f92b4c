WITH hours AS (
    SELECT building_id, trigger_date, tag_id, epoch(date_trunc('hour', ts))::BIGINT // 3600 AS hour, avg(value) AS mean
    FROM {own_readings}
    GROUP BY ALL
),
stretches AS (
    SELECT building_id, trigger_date, tag_id, hour, list(mean) OVER ahead AS means,
        dense_rank() OVER (ORDER BY building_id, trigger_date, tag_id) AS history
    FROM hours
    WINDOW ahead AS (PARTITION BY building_id, trigger_date, tag_id ORDER BY hour ROWS BETWEEN 0 PRECEDING AND 23 FOLLOWING)
    QUALIFY max(hour) OVER ahead = hour + 23 AND count(*) OVER ahead = 24
)
SELECT * REPLACE (means::DOUBLE[24] AS means) FROM stretches
