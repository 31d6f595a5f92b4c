SELECT * EXCLUDE ("Curve") FROM {publish_risk_curves} WHERE "Curve" = 'weekly'
