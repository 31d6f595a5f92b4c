SELECT * FROM {regular_tags(job_entries=monthly_entries)}
