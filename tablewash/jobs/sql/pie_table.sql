-- The 20 most frequent status texts and their share among those twenty.
WITH f AS (SELECT coalesce(status, 'nan') AS value, count(*) AS count FROM shipments GROUP BY 1),
t AS (SELECT *, row_number() OVER (ORDER BY count DESC, value) AS r FROM f)
SELECT value, count, count * 1.0 / sum(count) OVER () AS share FROM t WHERE r <= 20
