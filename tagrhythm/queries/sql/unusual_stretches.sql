WITH novelties AS MATERIALIZED (
    SELECT history, a.hour, min(array_distance(a.means, b.means)) / sqrt(24) AS novelty
    FROM {hourly_stretches} a JOIN {hourly_stretches} b USING (history)
    WHERE abs(a.hour - b.hour) >= 24
    GROUP BY ALL
    HAVING novelty >= 1e-8
),
first_pick AS (
    SELECT history, min(hour) AS hour
    FROM (FROM novelties QUALIFY max(novelty) OVER (PARTITION BY history) - novelty < 1e-8)
    GROUP BY ALL
),
after_first AS (
    SELECT n.* FROM novelties n JOIN first_pick p USING (history) WHERE abs(n.hour - p.hour) >= 24
),
second_pick AS (
    SELECT history, min(hour) AS hour
    FROM (FROM after_first QUALIFY max(novelty) OVER (PARTITION BY history) - novelty < 1e-8)
    GROUP BY ALL
),
after_second AS (
    SELECT n.* FROM after_first n JOIN second_pick p USING (history) WHERE abs(n.hour - p.hour) >= 24
),
third_pick AS (
    SELECT history, min(hour) AS hour
    FROM (FROM after_second QUALIFY max(novelty) OVER (PARTITION BY history) - novelty < 1e-8)
    GROUP BY ALL
),
picks AS MATERIALIZED (
    FROM (SELECT *, 1 AS position FROM first_pick UNION ALL SELECT *, 2 FROM second_pick UNION ALL SELECT *, 3 FROM third_pick)
    JOIN novelties USING (history, hour)
    JOIN {hourly_stretches} USING (history, hour)
)
SELECT a.building_id, a.trigger_date, a.tag_id, position, epoch_ms(a.hour * 3600000) AS start_ts,
    epoch_ms(min(b.hour) * 3600000) AS nearest_ts, novelty
FROM picks a JOIN {hourly_stretches} b USING (history)
WHERE abs(a.hour - b.hour) >= 24 AND array_distance(a.means, b.means) / sqrt(24) - novelty < 1e-8
GROUP BY ALL
