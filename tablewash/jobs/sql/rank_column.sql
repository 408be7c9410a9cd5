-- Shipments with cost_rank, the dense rank of cost, largest first.
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments)
SELECT s.*, CASE WHEN cost IS NULL THEN NULL ELSE CAST(dense_rank() OVER (ORDER BY cost DESC) AS DOUBLE) END AS cost_rank FROM s
