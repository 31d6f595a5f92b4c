WITH instants AS (
    SELECT tag_id, ts, count(*) AS n, if(min(value) = max(value), min(value), NULL) AS sent
    FROM {usable_readings}
    JOIN sensor_tags USING (tag_id)
    WHERE tag_type = 2
        AND tag_id IN (SELECT tag_id FROM {usable_readings} GROUP BY tag_id HAVING count(DISTINCT value) > 1)
    GROUP BY tag_id, ts
),
marked AS (
    SELECT *, (sent = lag(sent) OVER tag AND ts - lag(ts) OVER tag <= INTERVAL 3 HOUR) IS NOT TRUE AS opens
    FROM instants WINDOW tag AS (PARTITION BY tag_id ORDER BY ts)
),
runs AS (
    SELECT tag_id, min(ts) AS first_ts, max(ts) AS last_ts, sum(n)::BIGINT AS n_readings, min(sent) AS frozen_value
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY tag_id ORDER BY ts) AS run FROM marked)
    GROUP BY tag_id, run
)
SELECT tag_id, unnest(generate_series(first_ts::DATE, last_ts::DATE, INTERVAL 1 DAY))::DATE AS local_date,
    first_ts, last_ts, n_readings, frozen_value
FROM runs
WHERE last_ts - first_ts >= INTERVAL 12 HOUR AND n_readings >= 12
