WITH latest AS (
    SELECT * FROM {job_windows}
    QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY trigger_date DESC) = 1
),
months AS (
    SELECT job_id, building_id, start_date,
        unnest(generate_series(date_trunc('month', start_date), trigger_date::TIMESTAMP, INTERVAL 1 MONTH)) AS month
    FROM latest
)
SELECT job_id, building_id, start_date, month::DATE AS trigger_date FROM months WHERE month > start_date
