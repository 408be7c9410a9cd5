-- Counts behind a 30-bin histogram of the finite weights.
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments),
v AS (SELECT weight_kg AS x FROM s WHERE weight_kg IS NOT NULL AND NOT isinf(weight_kg)),
m AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30 AS w FROM v),
b AS (SELECT CAST(least(floor((x - m.lo) / m.w) + 1, 30) AS INTEGER) AS bin FROM v, m),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, m.lo + (g.bin - 1) * m.w AS bin_start, m.lo + g.bin * m.w AS bin_end,
       coalesce(c.n, 0) AS count
FROM range(1, 31) g(bin) CROSS JOIN m LEFT JOIN c ON c.bin = g.bin
