SELECT building_id, trigger_date, job_id, start_date,
    epoch(timezone('Asia/Shanghai', start_date::TIMESTAMP))::BIGINT AS start_s,
    epoch(timezone('Asia/Shanghai', trigger_date::TIMESTAMP))::BIGINT AS end_s
FROM {job_entries}
WHERE start_date < trigger_date
QUALIFY row_number() OVER (PARTITION BY building_id, trigger_date ORDER BY job_id DESC) = 1
