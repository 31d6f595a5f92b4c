SELECT curve AS "Curve", tag_id AS "TagId", weekday AS "WeekDay", slot AS "Time", actual AS "Value",
    expected AS "FittedValue", residual AS "ResidualValue", threshold1 AS "Threhold1", threshold2 AS "Threhold2",
    risk_index AS "RiskIndex", r2_train AS "FittedGoodness", trigger_date::VARCHAR AS "TriggerTime",
    building_id::VARCHAR AS "BuildingId", device_id AS "DeviceId"
FROM {risk_slots}
