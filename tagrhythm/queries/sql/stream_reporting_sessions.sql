WITH instants AS (
    SELECT tag_id, epoch_s, count(*) AS n,
        epoch_s - lag(epoch_s) OVER (PARTITION BY tag_id ORDER BY epoch_s) > 3600 AS opens
    FROM {usable_readings} GROUP BY tag_id, epoch_s
)
SELECT tag_id, min(epoch_s) AS first_s, max(epoch_s) AS last_s, sum(n)::BIGINT AS n_readings
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY tag_id ORDER BY epoch_s) AS session FROM instants)
GROUP BY tag_id, session
