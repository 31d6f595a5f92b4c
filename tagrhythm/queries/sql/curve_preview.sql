SELECT *,
    (row_number() OVER (
        PARTITION BY "Curve", "BuildingId", "TriggerTime", "DeviceId" ORDER BY "TagId", "WeekDay", "Time"
    ))::INT AS "Position"
FROM {publish_risk_curves}
QUALIFY "Position" <= 5
