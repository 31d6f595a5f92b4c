WITH parts AS (
    SELECT building_id, trigger_date, device_id, tag_id, is_train, count(*) AS n,
        CASE
            WHEN count(*) < 2 THEN NULL
            WHEN max(value) - min(value) < 1e-8 THEN (max(abs(value - fitted)) < 1e-8)::DOUBLE
            ELSE 1 - sum((value - fitted) ** 2) / (var_pop(value) * count(*))
        END AS score
    FROM {fitted_values} GROUP BY ALL
)
SELECT building_id, trigger_date, device_id, tag_id,
    max(n) FILTER (is_train) AS n_train,
    max(n) FILTER (NOT is_train) AS n_test,
    max(if(abs(score) < 1e-8, 0, score)) FILTER (is_train) AS r2_train,
    max(if(abs(score) < 1e-8, 0, score)) FILTER (NOT is_train) AS r2_test
FROM parts
GROUP BY ALL
