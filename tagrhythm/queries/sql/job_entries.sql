SELECT job_id, building_id, start_date, trigger_date FROM curve_jobs
