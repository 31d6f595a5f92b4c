-- Conjugate gradients on the centred normal equations. Started from zero, they reach the smallest
-- of the best-fitting weights, by a route that shares nothing with the library's solver.
WITH RECURSIVE series AS MATERIALIZED (
    SELECT building_id, trigger_date, device_id, tag_id, count(*)::DOUBLE AS n, favg(value) AS mean,
        row_number() OVER () AS id
    FROM {described_rows} WHERE is_train GROUP BY building_id, trigger_date, device_id, tag_id
),
training AS MATERIALIZED (
    SELECT id, value - mean AS deviation, string_split(active, ',') AS terms
    FROM {described_rows} JOIN series USING (building_id, trigger_date, device_id, tag_id) WHERE is_train
),
levels AS MATERIALIZED (
    SELECT id, term, n, count(*) AS c, fsum(deviation) - c * any_value(drift) AS b
    FROM (SELECT id, deviation, unnest(terms) AS term FROM training)
    JOIN (SELECT id, favg(deviation) AS drift FROM training GROUP BY id) USING (id)
    JOIN series USING (id)
    GROUP BY id, term, n
),
pairs AS (
    SELECT id, term, other, count(*) AS together
    FROM (SELECT id, term, unnest(terms) AS other FROM (SELECT id, terms, unnest(terms) AS term FROM training))
    GROUP BY ALL
),
matrix_rows AS (
    SELECT l.id, l.term, l.b, list((coalesce(together, 0) * l.n - l.c * o.c) / l.n ORDER BY o.term) AS entries
    FROM levels l
    JOIN levels o ON l.id = o.id
    LEFT JOIN pairs ON pairs.id = l.id AND pairs.term = l.term AND pairs.other = o.term
    GROUP BY l.id, l.term, l.b
),
systems AS MATERIALIZED (
    SELECT id, list(term ORDER BY term) AS terms, list(entries ORDER BY term) AS a, list(b ORDER BY term) AS b
    FROM matrix_rows GROUP BY id
),
descent AS (
    SELECT id, 0 AS step, list_transform(b, lambda x: 0::DOUBLE) AS w, b AS r, b AS p, list_dot_product(b, b) AS rr
    FROM systems
    UNION ALL
    SELECT id, step + 1, new_w, new_r, list_transform(new_r, lambda x, i: x + new_rr / rr * p[i]), new_rr
    FROM (
        SELECT *, list_dot_product(new_r, new_r) AS new_rr
        FROM (
            SELECT id, step, p, rr,
                list_transform(w, lambda x, i: x + alpha * p[i]) AS new_w,
                list_transform(r, lambda x, i: x - alpha * ap[i]) AS new_r
            FROM (
                SELECT *, rr / list_dot_product(p, ap) AS alpha
                FROM (
                    SELECT descent.*, list_transform(a, lambda entries: list_dot_product(entries, p)) AS ap
                    FROM descent JOIN systems USING (id)
                    WHERE step < 600 AND rr > 1e-29 * list_dot_product(b, b) + 1e-26
                )
                WHERE list_dot_product(p, ap) > 1e-9 * list_dot_product(p, p)
            )
        )
    )
),
weights AS (
    SELECT id, unnest(terms) AS term, unnest(w) AS weight
    FROM (SELECT id, arg_min(w, rr) AS w FROM descent GROUP BY id) JOIN systems USING (id)
),
with_intercept AS (
    SELECT * FROM weights
    UNION ALL
    SELECT id, 'intercept', any_value(mean) - fsum(weight * c / levels.n)
    FROM weights JOIN levels USING (id, term) JOIN series USING (id) GROUP BY id
)
SELECT building_id, trigger_date, device_id, tag_id, term, if(abs(weight) < 1e-8, 0, weight) AS weight
FROM with_intercept JOIN series USING (id)
