WITH scores AS (
    SELECT building_id, trigger_date, device_id, name[2:]::INT AS term, corr(x, label) ** 2 AS score
    FROM {polynomial_features} UNPIVOT (x FOR name IN (COLUMNS('^p[0-9]+$')))
    GROUP BY ALL
    HAVING max(x) - min(x) > 1e-8 * max(abs(x)) AND max(label) - min(label) > 1e-8 * max(abs(label))
),
best AS (
    SELECT * FROM scores
    QUALIFY row_number() OVER (
        PARTITION BY building_id, trigger_date, device_id ORDER BY round(score, 9) DESC, term DESC
    ) <= 5
)
SELECT building_id, trigger_date, device_id, term,
    (row_number() OVER (PARTITION BY building_id, trigger_date, device_id ORDER BY term))::INT AS position,
    if(score < 1e-8, 0, score) AS r_squared
FROM best
