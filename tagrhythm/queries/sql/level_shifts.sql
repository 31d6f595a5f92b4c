WITH deviations AS (
    SELECT *, value - avg(value) OVER (PARTITION BY building_id, trigger_date, tag_id, isodow(ts) <= 5, hour(ts)) AS gap
    FROM {own_readings}
),
days AS (
    SELECT building_id, trigger_date, tag_id, ts::DATE AS shift_date, count(*) AS n,
        sum(if(abs(gap) < 1e-8, 0, gap)) AS total, sum(if(abs(gap) < 1e-8, 0, gap * gap)) AS squares
    FROM deviations GROUP BY ALL
),
candidates AS (
    SELECT building_id, trigger_date, tag_id, shift_date,
        (sum(n) OVER earlier)::BIGINT AS n_before, (sum(n) OVER later)::BIGINT AS n_after,
        sum(total) OVER later / n_after - sum(total) OVER earlier / n_before AS shift,
        shift * shift * n_before * n_after / (n_before + n_after) / nullif(sum(squares) OVER tag, 0) AS share
    FROM days
    WINDOW tag AS (PARTITION BY building_id, trigger_date, tag_id),
        earlier AS (tag ORDER BY shift_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (tag ORDER BY shift_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
clearest AS (
    FROM candidates QUALIFY max(share) OVER (PARTITION BY building_id, trigger_date, tag_id) - share <= 1e-8
)
FROM clearest QUALIFY shift_date = min(shift_date) OVER (PARTITION BY building_id, trigger_date, tag_id)
