SELECT building_id, trigger_date, device_id, ts, winding_temp AS label,
    x ** 0 * y ** 0 AS p0,
    x ** 1 * y ** 0 AS p1, x ** 0 * y ** 1 AS p2,
    x ** 2 * y ** 0 AS p3, x ** 1 * y ** 1 AS p4, x ** 0 * y ** 2 AS p5,
    x ** 3 * y ** 0 AS p6, x ** 2 * y ** 1 AS p7, x ** 1 * y ** 2 AS p8,
    x ** 0 * y ** 3 AS p9,
    x ** 4 * y ** 0 AS p10, x ** 3 * y ** 1 AS p11, x ** 2 * y ** 2 AS p12,
    x ** 1 * y ** 3 AS p13, x ** 0 * y ** 4 AS p14,
    x ** 5 * y ** 0 AS p15, x ** 4 * y ** 1 AS p16, x ** 3 * y ** 2 AS p17,
    x ** 2 * y ** 3 AS p18, x ** 1 * y ** 4 AS p19, x ** 0 * y ** 5 AS p20
FROM (SELECT *, load_rate AS x, ambient_temp AS y FROM {device_metrics_wide})
WHERE x IS NOT NULL AND y IS NOT NULL AND winding_temp IS NOT NULL
