SELECT * FROM {daily_risk_curve(job_readings=gridded_readings)}
