-- The full cleaning run: dedupe, median fill, cap cost, standardize weight, keep 0 <= distance_km <= 5000.
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments),
d AS (SELECT * EXCLUDE (k) FROM (SELECT s.*, row_number() OVER (PARTITION BY file_id, shipment_ref, warehouse, carrier, weight_kg, distance_km, cost, items, pallets, delivery_days, is_express, shipped_at, status, notes ORDER BY row_id) AS k FROM s) WHERE k = 1),
f AS (SELECT row_id, file_id, shipment_ref, warehouse, carrier, CASE WHEN (SELECT count_if(weight_kg IS NULL) FROM d) > 0 THEN coalesce(CAST(weight_kg AS DOUBLE), (SELECT quantile_cont(CAST(weight_kg AS DOUBLE), 0.5) FROM d)) ELSE CAST(weight_kg AS DOUBLE) END AS weight_kg, CASE WHEN (SELECT count_if(distance_km IS NULL) FROM d) > 0 THEN coalesce(CAST(distance_km AS DOUBLE), (SELECT quantile_cont(CAST(distance_km AS DOUBLE), 0.5) FROM d)) ELSE CAST(distance_km AS DOUBLE) END AS distance_km, CASE WHEN (SELECT count_if(cost IS NULL) FROM d) > 0 THEN coalesce(CAST(cost AS DOUBLE), (SELECT quantile_cont(CAST(cost AS DOUBLE), 0.5) FROM d)) ELSE CAST(cost AS DOUBLE) END AS cost, CASE WHEN (SELECT count_if(items IS NULL) FROM d) > 0 THEN coalesce(CAST(items AS DOUBLE), (SELECT quantile_cont(CAST(items AS DOUBLE), 0.5) FROM d)) ELSE CAST(items AS DOUBLE) END AS items, CASE WHEN (SELECT count_if(pallets IS NULL) FROM d) > 0 THEN coalesce(CAST(pallets AS DOUBLE), (SELECT quantile_cont(CAST(pallets AS DOUBLE), 0.5) FROM d)) ELSE CAST(pallets AS DOUBLE) END AS pallets, CASE WHEN (SELECT count_if(delivery_days IS NULL) FROM d) > 0 THEN coalesce(CAST(delivery_days AS DOUBLE), (SELECT quantile_cont(CAST(delivery_days AS DOUBLE), 0.5) FROM d)) ELSE CAST(delivery_days AS DOUBLE) END AS delivery_days, is_express, shipped_at, status, notes FROM d),
qc AS (SELECT quantile_cont(cost, 0.25) AS q1, quantile_cont(cost, 0.75) AS q3 FROM f),
c AS (SELECT f.* REPLACE (CASE WHEN qc.q1 IS NULL OR qc.q3 = qc.q1 THEN cost
                               WHEN cost < qc.q1 - 1.5 * (qc.q3 - qc.q1) THEN qc.q1 - 1.5 * (qc.q3 - qc.q1)
                               WHEN cost > qc.q3 + 1.5 * (qc.q3 - qc.q1) THEN qc.q3 + 1.5 * (qc.q3 - qc.q1)
                               ELSE cost END AS cost) FROM f, qc),
m AS (SELECT avg(weight_kg) AS mu, stddev_samp(weight_kg - (SELECT avg(weight_kg) FROM c)) AS sd FROM c)
SELECT c.*, CASE WHEN m.sd IS NULL OR m.sd = 0 THEN 0.0 ELSE (c.weight_kg - m.mu) / m.sd END AS weight_kg_standardized
FROM c, m WHERE c.distance_km IS NULL OR (c.distance_km >= 0 AND c.distance_km <= 5000)
