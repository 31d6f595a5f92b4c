SELECT DISTINCT building_id, trigger_date, device_id, tag_id, threshold1, threshold2 FROM {reading_risk_index}
