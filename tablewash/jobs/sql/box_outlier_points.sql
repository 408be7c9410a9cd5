-- The delivery_days values beyond the box plot fences.
WITH q AS (SELECT quantile_cont(CAST(delivery_days AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(delivery_days AS DOUBLE), 0.5) AS med,
              quantile_cont(CAST(delivery_days AS DOUBLE), 0.75) AS q3 FROM shipments),
b AS (SELECT q1, med, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q WHERE q1 IS NOT NULL)
SELECT s.row_id, CAST(s.delivery_days AS DOUBLE) AS value FROM shipments s, b
WHERE s.delivery_days < b.lo OR s.delivery_days > b.hi
