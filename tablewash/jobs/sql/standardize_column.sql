-- Shipments with cost_standardized, a z-score using the sample standard deviation.
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments),
m AS (SELECT avg(cost) AS mu, stddev_samp(cost) AS sd FROM s)
SELECT s.*, CASE WHEN m.sd IS NULL OR m.sd = 0 OR isnan(m.sd) THEN 0.0 ELSE (s.cost - m.mu) / m.sd END AS cost_standardized FROM s, m
