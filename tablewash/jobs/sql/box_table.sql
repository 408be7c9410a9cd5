-- Quartiles, whiskers and outlier count behind a box plot of delivery_days.
WITH q AS (SELECT quantile_cont(CAST(delivery_days AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(delivery_days AS DOUBLE), 0.5) AS med,
              quantile_cont(CAST(delivery_days AS DOUBLE), 0.75) AS q3 FROM shipments),
b AS (SELECT q1, med, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q WHERE q1 IS NOT NULL)
SELECT b.q1, b.med AS median, b.q3,
       min(CASE WHEN s.delivery_days >= b.lo THEN s.delivery_days END) * 1.0 AS whisker_low,
       max(CASE WHEN s.delivery_days <= b.hi THEN s.delivery_days END) * 1.0 AS whisker_high,
       count_if(s.delivery_days < b.lo OR s.delivery_days > b.hi) AS outliers
FROM b, shipments s GROUP BY b.q1, b.med, b.q3
