WITH series AS (
    SELECT building_id, trigger_date, device_id, tag_id, count(*) AS n, favg(label) AS mean, var_pop(label) AS variance
    FROM {calendar_features} GROUP BY ALL HAVING max(label) - min(label) > 1e-8
),
scores AS (
    SELECT building_id, trigger_date, device_id, tag_id, feature,
        100 * list_position(['workday', 'month', 'day', 'hour', 'minute', 'weekday'], split_part(feature, '_', 1))
            + coalesce(try_cast(split_part(feature, '_', 2) AS INT), 0) AS place,
        fsum(label - mean) ** 2 / (count(*) * (n - count(*)) * variance) AS score
    FROM (SELECT *, unnest(string_split(active, ',')) AS feature FROM {calendar_features})
    JOIN series USING (building_id, trigger_date, device_id, tag_id)
    GROUP BY building_id, trigger_date, device_id, tag_id, feature, n, variance
    HAVING count(*) < n
),
best AS (
    SELECT * FROM scores
    QUALIFY row_number() OVER (
        PARTITION BY building_id, trigger_date, device_id, tag_id ORDER BY round(score, 9) DESC, place DESC
    ) <= 5
)
SELECT building_id, trigger_date, device_id, tag_id, feature,
    (row_number() OVER (PARTITION BY building_id, trigger_date, device_id, tag_id ORDER BY place))::INT AS position,
    if(score < 1e-8, 0, score) AS r_squared
FROM best
