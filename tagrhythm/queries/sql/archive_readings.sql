WITH dated AS (
    SELECT *, if(epoch_s BETWEEN 0 AND epoch(TIMESTAMPTZ '9999-12-31 23:59:59+08'), epoch_s, NULL) AS dated_s,
        if(isfinite(value), value, NULL) AS finite
    FROM readings
)
SELECT tag_id, coalesce(strftime(timezone('Asia/Shanghai', to_timestamp(dated_s)), '%Y-%m'), 'undated') AS month,
    count(*) AS n_rows, min(epoch_s) AS first_s, max(epoch_s) AS last_s,
    count(finite) AS n_finite, min(finite) AS min_value, max(finite) AS max_value
FROM dated
GROUP BY ALL
