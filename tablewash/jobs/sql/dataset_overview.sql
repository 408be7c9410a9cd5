-- Headline facts of shipments as (metric, value) rows.
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments),
f AS (
  SELECT count(*) AS n_rows, count_if(file_id IS NULL) + count_if(shipment_ref IS NULL) + count_if(warehouse IS NULL) + count_if(carrier IS NULL) + count_if(weight_kg IS NULL) + count_if(distance_km IS NULL) + count_if(cost IS NULL) + count_if(items IS NULL) + count_if(pallets IS NULL) + count_if(delivery_days IS NULL) + count_if(is_express IS NULL) + count_if(shipped_at IS NULL) + count_if(status IS NULL) + count_if(notes IS NULL) AS missing, 8 * count(file_id) + coalesce(sum(strlen(shipment_ref)), 0) + coalesce(sum(strlen(warehouse)), 0) + coalesce(sum(strlen(carrier)), 0) + 8 * count(weight_kg) + 8 * count(distance_km) + 8 * count(cost) + 8 * count(items) + 8 * count(pallets) + 8 * count(delivery_days) + count(is_express) + 8 * count(shipped_at) + coalesce(sum(strlen(status)), 0) + coalesce(sum(strlen(notes)), 0) AS size_bytes FROM s),
d AS (SELECT count(*) AS n_distinct FROM (SELECT DISTINCT file_id, shipment_ref, warehouse, carrier, weight_kg, distance_km, cost, items, pallets, delivery_days, is_express, shipped_at, status, notes FROM s))
SELECT 'Rows' AS metric, CAST(n_rows AS DOUBLE) AS value FROM f
UNION ALL SELECT 'Columns', 14.0
UNION ALL SELECT 'Numeric columns', 7.0
UNION ALL SELECT 'Non-numeric columns', 7.0
UNION ALL SELECT 'Missing values', CAST(missing AS DOUBLE) FROM f
UNION ALL SELECT 'Duplicate rows', CAST(n_rows - n_distinct AS DOUBLE) FROM f, d
UNION ALL SELECT 'Size (MB)', (CASE WHEN (size_bytes / 1048576.0) IS NULL OR isnan(CAST((size_bytes / 1048576.0) AS DOUBLE)) OR isinf(CAST((size_bytes / 1048576.0) AS DOUBLE)) THEN CAST((size_bytes / 1048576.0) AS DOUBLE) WHEN abs(CAST((size_bytes / 1048576.0) AS DOUBLE)) >= 1e17 THEN CAST((size_bytes / 1048576.0) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((size_bytes / 1048576.0) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) + 0.0 END) FROM f
