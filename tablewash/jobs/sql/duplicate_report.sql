-- Number of repeated rows of shipments and the positions of the first ten.
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments),
r AS (SELECT row_id, row_number() OVER (PARTITION BY file_id, shipment_ref, warehouse, carrier, weight_kg, distance_km, cost, items, pallets, delivery_days, is_express, shipped_at, status, notes ORDER BY row_id) AS k,
             row_number() OVER (ORDER BY row_id) AS pos FROM s),
d AS (SELECT pos, row_number() OVER (ORDER BY pos) AS j FROM r WHERE k > 1),
c AS (SELECT count(*) AS duplicates FROM d)
SELECT duplicates,
       coalesce((SELECT string_agg(CAST(pos AS VARCHAR), ', ' ORDER BY pos) FROM d WHERE j <= 10), '')
       || CASE WHEN duplicates > 10 THEN '... (+' || CAST(duplicates - 10 AS VARCHAR) || ' more)' ELSE '' END AS row_numbers
FROM c
