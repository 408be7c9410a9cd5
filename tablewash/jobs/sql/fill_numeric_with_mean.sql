-- Shipments with the gaps of numeric columns filled by the column mean.
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments)
SELECT row_id,
       file_id,
       shipment_ref,
       warehouse,
       carrier,
       CASE WHEN (SELECT count_if(weight_kg IS NULL) FROM s) > 0 THEN coalesce(CAST(weight_kg AS DOUBLE), (SELECT avg(CAST(weight_kg AS DOUBLE)) FROM s)) ELSE weight_kg END AS weight_kg,
       CASE WHEN (SELECT count_if(distance_km IS NULL) FROM s) > 0 THEN coalesce(CAST(distance_km AS DOUBLE), (SELECT avg(CAST(distance_km AS DOUBLE)) FROM s)) ELSE distance_km END AS distance_km,
       CASE WHEN (SELECT count_if(cost IS NULL) FROM s) > 0 THEN coalesce(CAST(cost AS DOUBLE), (SELECT avg(CAST(cost AS DOUBLE)) FROM s)) ELSE cost END AS cost,
       CASE WHEN (SELECT count_if(items IS NULL) FROM s) > 0 THEN coalesce(CAST(items AS DOUBLE), (SELECT avg(CAST(items AS DOUBLE)) FROM s)) ELSE items END AS items,
       CASE WHEN (SELECT count_if(pallets IS NULL) FROM s) > 0 THEN coalesce(CAST(pallets AS DOUBLE), (SELECT avg(CAST(pallets AS DOUBLE)) FROM s)) ELSE pallets END AS pallets,
       CASE WHEN (SELECT count_if(delivery_days IS NULL) FROM s) > 0 THEN coalesce(CAST(delivery_days AS DOUBLE), (SELECT avg(CAST(delivery_days AS DOUBLE)) FROM s)) ELSE delivery_days END AS delivery_days,
       is_express,
       shipped_at,
       status,
       notes
FROM s
