SELECT building_id, trigger_date, level, member_id, count(*) AS n_series,
    sum(n_low + n_medium + n_high)::BIGINT AS n_slots, sum(n_medium)::BIGINT AS n_medium,
    sum(n_high)::BIGINT AS n_high, avg(r2_train) AS mean_goodness
FROM (
    SELECT *, unnest(['building', 'device', 'tag']) AS level, unnest([building_id, device_id, tag_id]) AS member_id
    FROM {risk_thresholds} JOIN {regular_tags} USING (building_id, trigger_date, device_id, tag_id)
    WHERE curve = 'weekly'
)
GROUP BY ALL
