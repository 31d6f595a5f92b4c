SELECT * FROM {daily_risk_curve}
QUALIFY "TriggerTime" = max("TriggerTime") OVER (PARTITION BY "BuildingId")
