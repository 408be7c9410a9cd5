-- Non-null cells and logical bytes of every data column of shipments.
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments)
SELECT 'file_id' AS "column", count(file_id) AS non_null, CAST(8 * count(file_id) AS BIGINT) AS bytes FROM s
UNION ALL
SELECT 'shipment_ref' AS "column", count(shipment_ref) AS non_null, CAST(coalesce(sum(strlen(shipment_ref)), 0) AS BIGINT) AS bytes FROM s
UNION ALL
SELECT 'warehouse' AS "column", count(warehouse) AS non_null, CAST(coalesce(sum(strlen(warehouse)), 0) AS BIGINT) AS bytes FROM s
UNION ALL
SELECT 'carrier' AS "column", count(carrier) AS non_null, CAST(coalesce(sum(strlen(carrier)), 0) AS BIGINT) AS bytes FROM s
UNION ALL
SELECT 'weight_kg' AS "column", count(weight_kg) AS non_null, CAST(8 * count(weight_kg) AS BIGINT) AS bytes FROM s
UNION ALL
SELECT 'distance_km' AS "column", count(distance_km) AS non_null, CAST(8 * count(distance_km) AS BIGINT) AS bytes FROM s
UNION ALL
SELECT 'cost' AS "column", count(cost) AS non_null, CAST(8 * count(cost) AS BIGINT) AS bytes FROM s
UNION ALL
SELECT 'items' AS "column", count(items) AS non_null, CAST(8 * count(items) AS BIGINT) AS bytes FROM s
UNION ALL
SELECT 'pallets' AS "column", count(pallets) AS non_null, CAST(8 * count(pallets) AS BIGINT) AS bytes FROM s
UNION ALL
SELECT 'delivery_days' AS "column", count(delivery_days) AS non_null, CAST(8 * count(delivery_days) AS BIGINT) AS bytes FROM s
UNION ALL
SELECT 'is_express' AS "column", count(is_express) AS non_null, CAST(count(is_express) AS BIGINT) AS bytes FROM s
UNION ALL
SELECT 'shipped_at' AS "column", count(shipped_at) AS non_null, CAST(8 * count(shipped_at) AS BIGINT) AS bytes FROM s
UNION ALL
SELECT 'status' AS "column", count(status) AS non_null, CAST(coalesce(sum(strlen(status)), 0) AS BIGINT) AS bytes FROM s
UNION ALL
SELECT 'notes' AS "column", count(notes) AS non_null, CAST(coalesce(sum(strlen(notes)), 0) AS BIGINT) AS bytes FROM s
