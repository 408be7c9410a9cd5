-- Shipments with cost clipped to its interquartile fences (k = 1.5).
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments),
q AS (SELECT quantile_cont(cost, 0.25) AS q1, quantile_cont(cost, 0.75) AS q3 FROM s),
b AS (SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT row_id, file_id, shipment_ref, warehouse, carrier, weight_kg, distance_km,
       CASE WHEN b.q1 IS NULL OR b.q3 = b.q1 THEN cost
            WHEN cost < b.lo THEN b.lo WHEN cost > b.hi THEN b.hi ELSE cost END AS cost,
       items, pallets, delivery_days, is_express, shipped_at, status, notes
FROM s, b
