-- Distinct status texts in order of first appearance with their first row position.
WITH p AS (SELECT status, row_number() OVER (ORDER BY row_id) AS pos FROM shipments),
f AS (SELECT status AS value, min(pos) AS first_row FROM p WHERE status IS NOT NULL GROUP BY status)
SELECT value, first_row, CAST(row_number() OVER (ORDER BY first_row) AS INTEGER) AS ordinal FROM f
