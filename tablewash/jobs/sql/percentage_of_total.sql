-- Shipments with items_pct, each row's items as a percentage of all items.
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments),
t AS (SELECT sum(CAST(items AS DOUBLE)) AS total FROM s)
SELECT s.*, CASE WHEN t.total IS NULL OR t.total = 0 THEN 0.0 ELSE (CASE WHEN (s.items / t.total * 100) IS NULL OR isnan(CAST((s.items / t.total * 100) AS DOUBLE)) OR isinf(CAST((s.items / t.total * 100) AS DOUBLE)) THEN CAST((s.items / t.total * 100) AS DOUBLE) WHEN abs(CAST((s.items / t.total * 100) AS DOUBLE)) >= 1e17 THEN CAST((s.items / t.total * 100) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((s.items / t.total * 100) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) + 0.0 END) END AS items_pct FROM s, t
