SELECT * REPLACE (
    (arg_min("Threhold1", "TagId") OVER device - "ResidualValue" < 1e-8)::INT
        + (arg_min("Threhold2", "TagId") OVER device - "ResidualValue" < 1e-8)::INT AS "RiskIndex"
)
FROM {publish_risk_curves}
WINDOW device AS (PARTITION BY "Curve", "BuildingId", "TriggerTime", "DeviceId")
