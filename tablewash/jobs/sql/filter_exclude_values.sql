-- Shipments whose status is not cancelled, canceled or lost; missing status kept.
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments)
SELECT row_id, file_id, shipment_ref, warehouse, carrier, weight_kg, distance_km, cost, items, pallets, delivery_days, is_express, shipped_at, status, notes FROM s WHERE status IS NULL OR status NOT IN ('cancelled', 'canceled', 'lost')
