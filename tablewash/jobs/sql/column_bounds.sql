-- Smallest and largest cost; 0.0 for both on an empty table.
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments)
SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE min(cost) END AS min_value,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE max(cost) END AS max_value
FROM s
