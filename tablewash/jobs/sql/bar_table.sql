-- The 20 most frequent warehouse texts, null read as 'nan'.
WITH f AS (SELECT coalesce(warehouse, 'nan') AS value, count(*) AS count FROM shipments GROUP BY 1),
n AS (SELECT count(*) AS n_values FROM f)
SELECT value, count, CAST(r AS INTEGER) AS bar_rank, n_values > 20 AS truncated
FROM (SELECT *, row_number() OVER (ORDER BY count DESC, value) AS r FROM f), n
WHERE r <= 20
