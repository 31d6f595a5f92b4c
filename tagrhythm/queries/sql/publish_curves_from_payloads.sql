SELECT * FROM {publish_risk_curves(usable_readings=usable_elements)}
