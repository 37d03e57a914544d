-- Edges of Washington's (code '53') state and county outlines.
WITH edges AS (
    SELECT statefp, region_id, level, name, ring_id, seq, x1, y1, x2, y2
    FROM (
        SELECT statefp, region_id, level, name, ring_id, seq, x AS x1, y AS y1,
               lead(x) OVER w AS x2, lead(y) OVER w AS y2, lead(seq) OVER w AS next_seq
        FROM boundary_vertices
        WINDOW w AS (PARTITION BY region_id, ring_id ORDER BY seq)
    )
    WHERE next_seq = seq + 1
)
SELECT * FROM edges WHERE statefp = '53'
