WITH requests AS (
    SELECT tag_id, from_s, to_s, fetched_s, status IN ('missing', 'malformed') AS failed
    FROM reading_payloads JOIN {payload_outcomes} USING (payload_id)
    WHERE to_s > from_s
),
stretches AS (
    SELECT tag_id, at_s, lead(at_s) OVER (PARTITION BY tag_id ORDER BY at_s) AS until_s,
        coalesce((
            SELECT bool_and(failed) FROM requests r WHERE r.tag_id = p.tag_id AND from_s <= at_s AND at_s < to_s
        ), false) AS owed
    FROM (SELECT DISTINCT tag_id, unnest([from_s, to_s]) AS at_s FROM requests) p
),
ranges AS (
    SELECT tag_id, min(at_s) AS from_s, max(until_s) AS to_s
    FROM (SELECT *, sum((NOT owed)::INT) OVER (PARTITION BY tag_id ORDER BY at_s) AS run FROM stretches)
    WHERE owed GROUP BY tag_id, run
)
SELECT ranges.*, count(*) AS n_failures, max(fetched_s) AS last_failed_s
FROM ranges JOIN requests r ON r.tag_id = ranges.tag_id AND r.from_s < ranges.to_s AND r.to_s > ranges.from_s
GROUP BY ALL
