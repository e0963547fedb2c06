WITH usable AS (
    SELECT DISTINCT * FROM scored_pairs
    WHERE isfinite(p1) AND isfinite(p2) AND isfinite(p3) AND isfinite(p4)
),
means AS (
    SELECT id,
        (a.p1 + b.p1) / 2 AS p1, (a.p2 + b.p2) / 2 AS p2,
        (a.p3 + b.p3) / 2 AS p3, (a.p4 + b.p4) / 2 AS p4,
        (a.d1 + b.d1) / 2 AS d1, (a.d2 + b.d2) / 2 AS d2,
        (a.d3 + b.d3) / 2 AS d3, (a.d4 + b.d4) / 2 AS d4
    FROM usable a JOIN usable b USING (id)
    WHERE a.model = 'oversampled' AND b.model = 'augmented'
)
SELECT id, list_position([p1, p2, p3, p4], greatest(p1, p2, p3, p4)) AS prediction, * EXCLUDE (id)
FROM means
