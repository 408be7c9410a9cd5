-- Shipments with weight_kg_normalized = (weight_kg - min) / (max - min).
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments),
m AS (SELECT min(weight_kg) AS lo, max(weight_kg) AS hi FROM s)
SELECT s.*, CASE WHEN m.hi = m.lo OR isnan(m.hi - m.lo) THEN 0.0 ELSE (s.weight_kg - m.lo) / (m.hi - m.lo) END AS weight_kg_normalized FROM s, m
