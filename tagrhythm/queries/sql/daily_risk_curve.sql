SELECT * EXCLUDE ("Curve", "WeekDay") FROM {publish_risk_curves} WHERE "Curve" = 'daily'
