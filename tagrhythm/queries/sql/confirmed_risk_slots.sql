WITH counts AS (
    SELECT building_id, trigger_date, device_id, tag_id, strftime(ts, '%H:%M:%S') AS slot,
        count(*) FILTER (value - fitted > 1e-8) AS n_above, count(*) FILTER (fitted - value > 1e-8) AS n_below
    FROM {fitted_values}
    GROUP BY ALL
),
tested AS (
    SELECT counts.*, "RiskIndex" AS risk_index, n_above + n_below AS n,
        least(1, 2 * list_sum([
            exp(lgamma(n + 1) - lgamma(heads + 1) - lgamma(n - heads + 1) - n * ln(2))
            FOR heads IN range(least(n_above, n_below) + 1)
        ])) AS p
    FROM counts
    JOIN {daily_risk_curve} ON "BuildingId" = building_id::VARCHAR AND "TriggerTime" = trigger_date::VARCHAR
        AND "DeviceId" = device_id AND "TagId" = tag_id AND "Time" = slot
),
ranked AS (
    SELECT *, row_number() OVER (job ORDER BY p) AS place, count(*) OVER job AS m
    FROM tested
    WINDOW job AS (PARTITION BY building_id, trigger_date)
),
corrected AS (
    SELECT *, min(p * m / place) OVER (PARTITION BY building_id, trigger_date ORDER BY place DESC) AS q FROM ranked
)
SELECT building_id, trigger_date, device_id, tag_id, slot, risk_index, n_above, n_below,
    if(p < 1e-8, 0, p) AS p_value, if(q < 1e-8, 0, q) AS q_value, risk_index > 0 AND q - 0.05 <= 1e-8 AS confirmed
FROM corrected
