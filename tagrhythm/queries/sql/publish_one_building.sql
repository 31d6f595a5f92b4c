SELECT * FROM {publish_risk_curves(job_entries=largest_building_entry)}
