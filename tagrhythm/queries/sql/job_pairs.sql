SELECT building_id, trigger_date,
    lag(trigger_date) OVER (PARTITION BY building_id ORDER BY trigger_date) AS previous_date
FROM {job_windows}
QUALIFY previous_date IS NOT NULL
