-- Interquartile fences and outlier counts of cost within each warehouse (null warehouse is a group).
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments),
q AS (SELECT warehouse, count(cost) AS n_values, quantile_cont(cost, 0.25) AS q1, quantile_cont(cost, 0.75) AS q3 FROM s GROUP BY warehouse),
fz AS (SELECT warehouse, n_values, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q WHERE n_values >= 1 AND q3 <> q1)
SELECT fz.warehouse, fz.n_values, count_if(s.cost < fz.lo OR s.cost > fz.hi) AS outliers, fz.lo AS lower_bound, fz.hi AS upper_bound
FROM fz JOIN s ON s.warehouse IS NOT DISTINCT FROM fz.warehouse
GROUP BY fz.warehouse, fz.n_values, fz.lo, fz.hi
