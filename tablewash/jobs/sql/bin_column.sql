-- Shipments with weight_kg_binned, five equal-width bins closed on the right.
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments),
m AS (SELECT min(weight_kg) AS lo, max(weight_kg) AS hi FROM s)
SELECT s.*, CASE WHEN s.weight_kg IS NULL THEN NULL WHEN m.hi = m.lo THEN 'Bin_3' ELSE 'Bin_' || CAST(1 + CASE WHEN s.weight_kg > m.lo + 1 * (m.hi - m.lo) / 5 THEN 1 ELSE 0 END + CASE WHEN s.weight_kg > m.lo + 2 * (m.hi - m.lo) / 5 THEN 1 ELSE 0 END + CASE WHEN s.weight_kg > m.lo + 3 * (m.hi - m.lo) / 5 THEN 1 ELSE 0 END + CASE WHEN s.weight_kg > m.lo + 4 * (m.hi - m.lo) / 5 THEN 1 ELSE 0 END AS VARCHAR) END AS weight_kg_binned FROM s, m
