-- cost ordered by shipped_at, missing times last, ties by row_id.
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments)
SELECT row_id, shipped_at AS x, cost AS y, row_number() OVER (ORDER BY shipped_at ASC NULLS LAST, row_id) AS point_no FROM s
