-- Shipments with cost_growth, the row-over-row percentage change with gaps carried forward.
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments),
w AS (SELECT s.*, last_value(cost IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p FROM s),
g AS (SELECT w.*, (coalesce(cost, p) / p - 1) * 100 AS raw FROM w WHERE p IS NOT NULL AND p <> 0)
SELECT w.row_id, w.file_id, w.shipment_ref, w.warehouse, w.carrier, w.weight_kg, w.distance_km, w.cost, w.items, w.pallets, w.delivery_days, w.is_express, w.shipped_at, w.status, w.notes,
       CASE WHEN g.raw IS NULL OR isnan(g.raw) OR isinf(g.raw) THEN NULL ELSE (CASE WHEN (g.raw) IS NULL OR isnan(CAST((g.raw) AS DOUBLE)) OR isinf(CAST((g.raw) AS DOUBLE)) THEN CAST((g.raw) AS DOUBLE) WHEN abs(CAST((g.raw) AS DOUBLE)) >= 1e17 THEN CAST((g.raw) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((g.raw) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) + 0.0 END) END AS cost_growth
FROM w LEFT JOIN g ON g.row_id = w.row_id
