-- Pearson correlation of every ordered pair of numeric columns of shipments.
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments),
p AS (
SELECT 'file_id' AS column_x, 'file_id' AS column_y,
       regr_count(CAST(file_id AS DOUBLE), CAST(file_id AS DOUBLE)) AS n,
       count_if(file_id IS NOT NULL AND file_id IS NOT NULL AND (isinf(CAST(file_id AS DOUBLE)) OR isinf(CAST(file_id AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN file_id IS NOT NULL THEN CAST(file_id AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN file_id IS NOT NULL THEN CAST(file_id AS DOUBLE) END) AS vy,
       corr((CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(file_id AS DOUBLE))) OR isnan(avg(CAST(file_id AS DOUBLE))) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0)), (CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(file_id AS DOUBLE))) OR isnan(avg(CAST(file_id AS DOUBLE))) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'file_id' AS column_x, 'weight_kg' AS column_y,
       regr_count(CAST(weight_kg AS DOUBLE), CAST(file_id AS DOUBLE)) AS n,
       count_if(file_id IS NOT NULL AND weight_kg IS NOT NULL AND (isinf(CAST(file_id AS DOUBLE)) OR isinf(CAST(weight_kg AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN weight_kg IS NOT NULL THEN CAST(file_id AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN file_id IS NOT NULL THEN CAST(weight_kg AS DOUBLE) END) AS vy,
       corr((CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(weight_kg AS DOUBLE))) OR isnan(avg(CAST(weight_kg AS DOUBLE))) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0)), (CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(file_id AS DOUBLE))) OR isnan(avg(CAST(file_id AS DOUBLE))) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'file_id' AS column_x, 'distance_km' AS column_y,
       regr_count(CAST(distance_km AS DOUBLE), CAST(file_id AS DOUBLE)) AS n,
       count_if(file_id IS NOT NULL AND distance_km IS NOT NULL AND (isinf(CAST(file_id AS DOUBLE)) OR isinf(CAST(distance_km AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN distance_km IS NOT NULL THEN CAST(file_id AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN file_id IS NOT NULL THEN CAST(distance_km AS DOUBLE) END) AS vy,
       corr((CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(distance_km AS DOUBLE))) OR isnan(avg(CAST(distance_km AS DOUBLE))) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0)), (CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(file_id AS DOUBLE))) OR isnan(avg(CAST(file_id AS DOUBLE))) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'file_id' AS column_x, 'cost' AS column_y,
       regr_count(CAST(cost AS DOUBLE), CAST(file_id AS DOUBLE)) AS n,
       count_if(file_id IS NOT NULL AND cost IS NOT NULL AND (isinf(CAST(file_id AS DOUBLE)) OR isinf(CAST(cost AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN cost IS NOT NULL THEN CAST(file_id AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN file_id IS NOT NULL THEN CAST(cost AS DOUBLE) END) AS vy,
       corr((CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(cost AS DOUBLE))) OR isnan(avg(CAST(cost AS DOUBLE))) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0)), (CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(file_id AS DOUBLE))) OR isnan(avg(CAST(file_id AS DOUBLE))) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'file_id' AS column_x, 'items' AS column_y,
       regr_count(CAST(items AS DOUBLE), CAST(file_id AS DOUBLE)) AS n,
       count_if(file_id IS NOT NULL AND items IS NOT NULL AND (isinf(CAST(file_id AS DOUBLE)) OR isinf(CAST(items AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN items IS NOT NULL THEN CAST(file_id AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN file_id IS NOT NULL THEN CAST(items AS DOUBLE) END) AS vy,
       corr((CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(items AS DOUBLE))) OR isnan(avg(CAST(items AS DOUBLE))) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0)), (CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(file_id AS DOUBLE))) OR isnan(avg(CAST(file_id AS DOUBLE))) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'file_id' AS column_x, 'pallets' AS column_y,
       regr_count(CAST(pallets AS DOUBLE), CAST(file_id AS DOUBLE)) AS n,
       count_if(file_id IS NOT NULL AND pallets IS NOT NULL AND (isinf(CAST(file_id AS DOUBLE)) OR isinf(CAST(pallets AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN pallets IS NOT NULL THEN CAST(file_id AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN file_id IS NOT NULL THEN CAST(pallets AS DOUBLE) END) AS vy,
       corr((CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(pallets AS DOUBLE))) OR isnan(avg(CAST(pallets AS DOUBLE))) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0)), (CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(file_id AS DOUBLE))) OR isnan(avg(CAST(file_id AS DOUBLE))) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'file_id' AS column_x, 'delivery_days' AS column_y,
       regr_count(CAST(delivery_days AS DOUBLE), CAST(file_id AS DOUBLE)) AS n,
       count_if(file_id IS NOT NULL AND delivery_days IS NOT NULL AND (isinf(CAST(file_id AS DOUBLE)) OR isinf(CAST(delivery_days AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN delivery_days IS NOT NULL THEN CAST(file_id AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN file_id IS NOT NULL THEN CAST(delivery_days AS DOUBLE) END) AS vy,
       corr((CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(delivery_days AS DOUBLE))) OR isnan(avg(CAST(delivery_days AS DOUBLE))) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0)), (CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(file_id AS DOUBLE))) OR isnan(avg(CAST(file_id AS DOUBLE))) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'weight_kg' AS column_x, 'file_id' AS column_y,
       regr_count(CAST(file_id AS DOUBLE), CAST(weight_kg AS DOUBLE)) AS n,
       count_if(weight_kg IS NOT NULL AND file_id IS NOT NULL AND (isinf(CAST(weight_kg AS DOUBLE)) OR isinf(CAST(file_id AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN file_id IS NOT NULL THEN CAST(weight_kg AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN weight_kg IS NOT NULL THEN CAST(file_id AS DOUBLE) END) AS vy,
       corr((CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(file_id AS DOUBLE))) OR isnan(avg(CAST(file_id AS DOUBLE))) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0)), (CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(weight_kg AS DOUBLE))) OR isnan(avg(CAST(weight_kg AS DOUBLE))) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'weight_kg' AS column_x, 'weight_kg' AS column_y,
       regr_count(CAST(weight_kg AS DOUBLE), CAST(weight_kg AS DOUBLE)) AS n,
       count_if(weight_kg IS NOT NULL AND weight_kg IS NOT NULL AND (isinf(CAST(weight_kg AS DOUBLE)) OR isinf(CAST(weight_kg AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN weight_kg IS NOT NULL THEN CAST(weight_kg AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN weight_kg IS NOT NULL THEN CAST(weight_kg AS DOUBLE) END) AS vy,
       corr((CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(weight_kg AS DOUBLE))) OR isnan(avg(CAST(weight_kg AS DOUBLE))) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0)), (CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(weight_kg AS DOUBLE))) OR isnan(avg(CAST(weight_kg AS DOUBLE))) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'weight_kg' AS column_x, 'distance_km' AS column_y,
       regr_count(CAST(distance_km AS DOUBLE), CAST(weight_kg AS DOUBLE)) AS n,
       count_if(weight_kg IS NOT NULL AND distance_km IS NOT NULL AND (isinf(CAST(weight_kg AS DOUBLE)) OR isinf(CAST(distance_km AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN distance_km IS NOT NULL THEN CAST(weight_kg AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN weight_kg IS NOT NULL THEN CAST(distance_km AS DOUBLE) END) AS vy,
       corr((CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(distance_km AS DOUBLE))) OR isnan(avg(CAST(distance_km AS DOUBLE))) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0)), (CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(weight_kg AS DOUBLE))) OR isnan(avg(CAST(weight_kg AS DOUBLE))) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'weight_kg' AS column_x, 'cost' AS column_y,
       regr_count(CAST(cost AS DOUBLE), CAST(weight_kg AS DOUBLE)) AS n,
       count_if(weight_kg IS NOT NULL AND cost IS NOT NULL AND (isinf(CAST(weight_kg AS DOUBLE)) OR isinf(CAST(cost AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN cost IS NOT NULL THEN CAST(weight_kg AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN weight_kg IS NOT NULL THEN CAST(cost AS DOUBLE) END) AS vy,
       corr((CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(cost AS DOUBLE))) OR isnan(avg(CAST(cost AS DOUBLE))) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0)), (CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(weight_kg AS DOUBLE))) OR isnan(avg(CAST(weight_kg AS DOUBLE))) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'weight_kg' AS column_x, 'items' AS column_y,
       regr_count(CAST(items AS DOUBLE), CAST(weight_kg AS DOUBLE)) AS n,
       count_if(weight_kg IS NOT NULL AND items IS NOT NULL AND (isinf(CAST(weight_kg AS DOUBLE)) OR isinf(CAST(items AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN items IS NOT NULL THEN CAST(weight_kg AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN weight_kg IS NOT NULL THEN CAST(items AS DOUBLE) END) AS vy,
       corr((CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(items AS DOUBLE))) OR isnan(avg(CAST(items AS DOUBLE))) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0)), (CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(weight_kg AS DOUBLE))) OR isnan(avg(CAST(weight_kg AS DOUBLE))) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'weight_kg' AS column_x, 'pallets' AS column_y,
       regr_count(CAST(pallets AS DOUBLE), CAST(weight_kg AS DOUBLE)) AS n,
       count_if(weight_kg IS NOT NULL AND pallets IS NOT NULL AND (isinf(CAST(weight_kg AS DOUBLE)) OR isinf(CAST(pallets AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN pallets IS NOT NULL THEN CAST(weight_kg AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN weight_kg IS NOT NULL THEN CAST(pallets AS DOUBLE) END) AS vy,
       corr((CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(pallets AS DOUBLE))) OR isnan(avg(CAST(pallets AS DOUBLE))) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0)), (CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(weight_kg AS DOUBLE))) OR isnan(avg(CAST(weight_kg AS DOUBLE))) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'weight_kg' AS column_x, 'delivery_days' AS column_y,
       regr_count(CAST(delivery_days AS DOUBLE), CAST(weight_kg AS DOUBLE)) AS n,
       count_if(weight_kg IS NOT NULL AND delivery_days IS NOT NULL AND (isinf(CAST(weight_kg AS DOUBLE)) OR isinf(CAST(delivery_days AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN delivery_days IS NOT NULL THEN CAST(weight_kg AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN weight_kg IS NOT NULL THEN CAST(delivery_days AS DOUBLE) END) AS vy,
       corr((CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(delivery_days AS DOUBLE))) OR isnan(avg(CAST(delivery_days AS DOUBLE))) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0)), (CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(weight_kg AS DOUBLE))) OR isnan(avg(CAST(weight_kg AS DOUBLE))) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'distance_km' AS column_x, 'file_id' AS column_y,
       regr_count(CAST(file_id AS DOUBLE), CAST(distance_km AS DOUBLE)) AS n,
       count_if(distance_km IS NOT NULL AND file_id IS NOT NULL AND (isinf(CAST(distance_km AS DOUBLE)) OR isinf(CAST(file_id AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN file_id IS NOT NULL THEN CAST(distance_km AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN distance_km IS NOT NULL THEN CAST(file_id AS DOUBLE) END) AS vy,
       corr((CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(file_id AS DOUBLE))) OR isnan(avg(CAST(file_id AS DOUBLE))) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0)), (CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(distance_km AS DOUBLE))) OR isnan(avg(CAST(distance_km AS DOUBLE))) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'distance_km' AS column_x, 'weight_kg' AS column_y,
       regr_count(CAST(weight_kg AS DOUBLE), CAST(distance_km AS DOUBLE)) AS n,
       count_if(distance_km IS NOT NULL AND weight_kg IS NOT NULL AND (isinf(CAST(distance_km AS DOUBLE)) OR isinf(CAST(weight_kg AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN weight_kg IS NOT NULL THEN CAST(distance_km AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN distance_km IS NOT NULL THEN CAST(weight_kg AS DOUBLE) END) AS vy,
       corr((CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(weight_kg AS DOUBLE))) OR isnan(avg(CAST(weight_kg AS DOUBLE))) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0)), (CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(distance_km AS DOUBLE))) OR isnan(avg(CAST(distance_km AS DOUBLE))) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'distance_km' AS column_x, 'distance_km' AS column_y,
       regr_count(CAST(distance_km AS DOUBLE), CAST(distance_km AS DOUBLE)) AS n,
       count_if(distance_km IS NOT NULL AND distance_km IS NOT NULL AND (isinf(CAST(distance_km AS DOUBLE)) OR isinf(CAST(distance_km AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN distance_km IS NOT NULL THEN CAST(distance_km AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN distance_km IS NOT NULL THEN CAST(distance_km AS DOUBLE) END) AS vy,
       corr((CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(distance_km AS DOUBLE))) OR isnan(avg(CAST(distance_km AS DOUBLE))) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0)), (CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(distance_km AS DOUBLE))) OR isnan(avg(CAST(distance_km AS DOUBLE))) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'distance_km' AS column_x, 'cost' AS column_y,
       regr_count(CAST(cost AS DOUBLE), CAST(distance_km AS DOUBLE)) AS n,
       count_if(distance_km IS NOT NULL AND cost IS NOT NULL AND (isinf(CAST(distance_km AS DOUBLE)) OR isinf(CAST(cost AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN cost IS NOT NULL THEN CAST(distance_km AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN distance_km IS NOT NULL THEN CAST(cost AS DOUBLE) END) AS vy,
       corr((CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(cost AS DOUBLE))) OR isnan(avg(CAST(cost AS DOUBLE))) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0)), (CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(distance_km AS DOUBLE))) OR isnan(avg(CAST(distance_km AS DOUBLE))) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'distance_km' AS column_x, 'items' AS column_y,
       regr_count(CAST(items AS DOUBLE), CAST(distance_km AS DOUBLE)) AS n,
       count_if(distance_km IS NOT NULL AND items IS NOT NULL AND (isinf(CAST(distance_km AS DOUBLE)) OR isinf(CAST(items AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN items IS NOT NULL THEN CAST(distance_km AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN distance_km IS NOT NULL THEN CAST(items AS DOUBLE) END) AS vy,
       corr((CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(items AS DOUBLE))) OR isnan(avg(CAST(items AS DOUBLE))) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0)), (CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(distance_km AS DOUBLE))) OR isnan(avg(CAST(distance_km AS DOUBLE))) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'distance_km' AS column_x, 'pallets' AS column_y,
       regr_count(CAST(pallets AS DOUBLE), CAST(distance_km AS DOUBLE)) AS n,
       count_if(distance_km IS NOT NULL AND pallets IS NOT NULL AND (isinf(CAST(distance_km AS DOUBLE)) OR isinf(CAST(pallets AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN pallets IS NOT NULL THEN CAST(distance_km AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN distance_km IS NOT NULL THEN CAST(pallets AS DOUBLE) END) AS vy,
       corr((CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(pallets AS DOUBLE))) OR isnan(avg(CAST(pallets AS DOUBLE))) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0)), (CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(distance_km AS DOUBLE))) OR isnan(avg(CAST(distance_km AS DOUBLE))) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'distance_km' AS column_x, 'delivery_days' AS column_y,
       regr_count(CAST(delivery_days AS DOUBLE), CAST(distance_km AS DOUBLE)) AS n,
       count_if(distance_km IS NOT NULL AND delivery_days IS NOT NULL AND (isinf(CAST(distance_km AS DOUBLE)) OR isinf(CAST(delivery_days AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN delivery_days IS NOT NULL THEN CAST(distance_km AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN distance_km IS NOT NULL THEN CAST(delivery_days AS DOUBLE) END) AS vy,
       corr((CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(delivery_days AS DOUBLE))) OR isnan(avg(CAST(delivery_days AS DOUBLE))) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0)), (CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(distance_km AS DOUBLE))) OR isnan(avg(CAST(distance_km AS DOUBLE))) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'cost' AS column_x, 'file_id' AS column_y,
       regr_count(CAST(file_id AS DOUBLE), CAST(cost AS DOUBLE)) AS n,
       count_if(cost IS NOT NULL AND file_id IS NOT NULL AND (isinf(CAST(cost AS DOUBLE)) OR isinf(CAST(file_id AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN file_id IS NOT NULL THEN CAST(cost AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN cost IS NOT NULL THEN CAST(file_id AS DOUBLE) END) AS vy,
       corr((CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(file_id AS DOUBLE))) OR isnan(avg(CAST(file_id AS DOUBLE))) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0)), (CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(cost AS DOUBLE))) OR isnan(avg(CAST(cost AS DOUBLE))) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'cost' AS column_x, 'weight_kg' AS column_y,
       regr_count(CAST(weight_kg AS DOUBLE), CAST(cost AS DOUBLE)) AS n,
       count_if(cost IS NOT NULL AND weight_kg IS NOT NULL AND (isinf(CAST(cost AS DOUBLE)) OR isinf(CAST(weight_kg AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN weight_kg IS NOT NULL THEN CAST(cost AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN cost IS NOT NULL THEN CAST(weight_kg AS DOUBLE) END) AS vy,
       corr((CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(weight_kg AS DOUBLE))) OR isnan(avg(CAST(weight_kg AS DOUBLE))) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0)), (CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(cost AS DOUBLE))) OR isnan(avg(CAST(cost AS DOUBLE))) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'cost' AS column_x, 'distance_km' AS column_y,
       regr_count(CAST(distance_km AS DOUBLE), CAST(cost AS DOUBLE)) AS n,
       count_if(cost IS NOT NULL AND distance_km IS NOT NULL AND (isinf(CAST(cost AS DOUBLE)) OR isinf(CAST(distance_km AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN distance_km IS NOT NULL THEN CAST(cost AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN cost IS NOT NULL THEN CAST(distance_km AS DOUBLE) END) AS vy,
       corr((CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(distance_km AS DOUBLE))) OR isnan(avg(CAST(distance_km AS DOUBLE))) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0)), (CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(cost AS DOUBLE))) OR isnan(avg(CAST(cost AS DOUBLE))) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'cost' AS column_x, 'cost' AS column_y,
       regr_count(CAST(cost AS DOUBLE), CAST(cost AS DOUBLE)) AS n,
       count_if(cost IS NOT NULL AND cost IS NOT NULL AND (isinf(CAST(cost AS DOUBLE)) OR isinf(CAST(cost AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN cost IS NOT NULL THEN CAST(cost AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN cost IS NOT NULL THEN CAST(cost AS DOUBLE) END) AS vy,
       corr((CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(cost AS DOUBLE))) OR isnan(avg(CAST(cost AS DOUBLE))) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0)), (CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(cost AS DOUBLE))) OR isnan(avg(CAST(cost AS DOUBLE))) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'cost' AS column_x, 'items' AS column_y,
       regr_count(CAST(items AS DOUBLE), CAST(cost AS DOUBLE)) AS n,
       count_if(cost IS NOT NULL AND items IS NOT NULL AND (isinf(CAST(cost AS DOUBLE)) OR isinf(CAST(items AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN items IS NOT NULL THEN CAST(cost AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN cost IS NOT NULL THEN CAST(items AS DOUBLE) END) AS vy,
       corr((CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(items AS DOUBLE))) OR isnan(avg(CAST(items AS DOUBLE))) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0)), (CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(cost AS DOUBLE))) OR isnan(avg(CAST(cost AS DOUBLE))) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'cost' AS column_x, 'pallets' AS column_y,
       regr_count(CAST(pallets AS DOUBLE), CAST(cost AS DOUBLE)) AS n,
       count_if(cost IS NOT NULL AND pallets IS NOT NULL AND (isinf(CAST(cost AS DOUBLE)) OR isinf(CAST(pallets AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN pallets IS NOT NULL THEN CAST(cost AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN cost IS NOT NULL THEN CAST(pallets AS DOUBLE) END) AS vy,
       corr((CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(pallets AS DOUBLE))) OR isnan(avg(CAST(pallets AS DOUBLE))) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0)), (CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(cost AS DOUBLE))) OR isnan(avg(CAST(cost AS DOUBLE))) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'cost' AS column_x, 'delivery_days' AS column_y,
       regr_count(CAST(delivery_days AS DOUBLE), CAST(cost AS DOUBLE)) AS n,
       count_if(cost IS NOT NULL AND delivery_days IS NOT NULL AND (isinf(CAST(cost AS DOUBLE)) OR isinf(CAST(delivery_days AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN delivery_days IS NOT NULL THEN CAST(cost AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN cost IS NOT NULL THEN CAST(delivery_days AS DOUBLE) END) AS vy,
       corr((CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(delivery_days AS DOUBLE))) OR isnan(avg(CAST(delivery_days AS DOUBLE))) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0)), (CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(cost AS DOUBLE))) OR isnan(avg(CAST(cost AS DOUBLE))) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'items' AS column_x, 'file_id' AS column_y,
       regr_count(CAST(file_id AS DOUBLE), CAST(items AS DOUBLE)) AS n,
       count_if(items IS NOT NULL AND file_id IS NOT NULL AND (isinf(CAST(items AS DOUBLE)) OR isinf(CAST(file_id AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN file_id IS NOT NULL THEN CAST(items AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN items IS NOT NULL THEN CAST(file_id AS DOUBLE) END) AS vy,
       corr((CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(file_id AS DOUBLE))) OR isnan(avg(CAST(file_id AS DOUBLE))) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0)), (CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(items AS DOUBLE))) OR isnan(avg(CAST(items AS DOUBLE))) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'items' AS column_x, 'weight_kg' AS column_y,
       regr_count(CAST(weight_kg AS DOUBLE), CAST(items AS DOUBLE)) AS n,
       count_if(items IS NOT NULL AND weight_kg IS NOT NULL AND (isinf(CAST(items AS DOUBLE)) OR isinf(CAST(weight_kg AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN weight_kg IS NOT NULL THEN CAST(items AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN items IS NOT NULL THEN CAST(weight_kg AS DOUBLE) END) AS vy,
       corr((CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(weight_kg AS DOUBLE))) OR isnan(avg(CAST(weight_kg AS DOUBLE))) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0)), (CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(items AS DOUBLE))) OR isnan(avg(CAST(items AS DOUBLE))) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'items' AS column_x, 'distance_km' AS column_y,
       regr_count(CAST(distance_km AS DOUBLE), CAST(items AS DOUBLE)) AS n,
       count_if(items IS NOT NULL AND distance_km IS NOT NULL AND (isinf(CAST(items AS DOUBLE)) OR isinf(CAST(distance_km AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN distance_km IS NOT NULL THEN CAST(items AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN items IS NOT NULL THEN CAST(distance_km AS DOUBLE) END) AS vy,
       corr((CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(distance_km AS DOUBLE))) OR isnan(avg(CAST(distance_km AS DOUBLE))) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0)), (CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(items AS DOUBLE))) OR isnan(avg(CAST(items AS DOUBLE))) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'items' AS column_x, 'cost' AS column_y,
       regr_count(CAST(cost AS DOUBLE), CAST(items AS DOUBLE)) AS n,
       count_if(items IS NOT NULL AND cost IS NOT NULL AND (isinf(CAST(items AS DOUBLE)) OR isinf(CAST(cost AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN cost IS NOT NULL THEN CAST(items AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN items IS NOT NULL THEN CAST(cost AS DOUBLE) END) AS vy,
       corr((CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(cost AS DOUBLE))) OR isnan(avg(CAST(cost AS DOUBLE))) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0)), (CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(items AS DOUBLE))) OR isnan(avg(CAST(items AS DOUBLE))) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'items' AS column_x, 'items' AS column_y,
       regr_count(CAST(items AS DOUBLE), CAST(items AS DOUBLE)) AS n,
       count_if(items IS NOT NULL AND items IS NOT NULL AND (isinf(CAST(items AS DOUBLE)) OR isinf(CAST(items AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN items IS NOT NULL THEN CAST(items AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN items IS NOT NULL THEN CAST(items AS DOUBLE) END) AS vy,
       corr((CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(items AS DOUBLE))) OR isnan(avg(CAST(items AS DOUBLE))) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0)), (CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(items AS DOUBLE))) OR isnan(avg(CAST(items AS DOUBLE))) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'items' AS column_x, 'pallets' AS column_y,
       regr_count(CAST(pallets AS DOUBLE), CAST(items AS DOUBLE)) AS n,
       count_if(items IS NOT NULL AND pallets IS NOT NULL AND (isinf(CAST(items AS DOUBLE)) OR isinf(CAST(pallets AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN pallets IS NOT NULL THEN CAST(items AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN items IS NOT NULL THEN CAST(pallets AS DOUBLE) END) AS vy,
       corr((CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(pallets AS DOUBLE))) OR isnan(avg(CAST(pallets AS DOUBLE))) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0)), (CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(items AS DOUBLE))) OR isnan(avg(CAST(items AS DOUBLE))) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'items' AS column_x, 'delivery_days' AS column_y,
       regr_count(CAST(delivery_days AS DOUBLE), CAST(items AS DOUBLE)) AS n,
       count_if(items IS NOT NULL AND delivery_days IS NOT NULL AND (isinf(CAST(items AS DOUBLE)) OR isinf(CAST(delivery_days AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN delivery_days IS NOT NULL THEN CAST(items AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN items IS NOT NULL THEN CAST(delivery_days AS DOUBLE) END) AS vy,
       corr((CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(delivery_days AS DOUBLE))) OR isnan(avg(CAST(delivery_days AS DOUBLE))) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0)), (CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(items AS DOUBLE))) OR isnan(avg(CAST(items AS DOUBLE))) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'pallets' AS column_x, 'file_id' AS column_y,
       regr_count(CAST(file_id AS DOUBLE), CAST(pallets AS DOUBLE)) AS n,
       count_if(pallets IS NOT NULL AND file_id IS NOT NULL AND (isinf(CAST(pallets AS DOUBLE)) OR isinf(CAST(file_id AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN file_id IS NOT NULL THEN CAST(pallets AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN pallets IS NOT NULL THEN CAST(file_id AS DOUBLE) END) AS vy,
       corr((CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(file_id AS DOUBLE))) OR isnan(avg(CAST(file_id AS DOUBLE))) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0)), (CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(pallets AS DOUBLE))) OR isnan(avg(CAST(pallets AS DOUBLE))) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'pallets' AS column_x, 'weight_kg' AS column_y,
       regr_count(CAST(weight_kg AS DOUBLE), CAST(pallets AS DOUBLE)) AS n,
       count_if(pallets IS NOT NULL AND weight_kg IS NOT NULL AND (isinf(CAST(pallets AS DOUBLE)) OR isinf(CAST(weight_kg AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN weight_kg IS NOT NULL THEN CAST(pallets AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN pallets IS NOT NULL THEN CAST(weight_kg AS DOUBLE) END) AS vy,
       corr((CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(weight_kg AS DOUBLE))) OR isnan(avg(CAST(weight_kg AS DOUBLE))) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0)), (CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(pallets AS DOUBLE))) OR isnan(avg(CAST(pallets AS DOUBLE))) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'pallets' AS column_x, 'distance_km' AS column_y,
       regr_count(CAST(distance_km AS DOUBLE), CAST(pallets AS DOUBLE)) AS n,
       count_if(pallets IS NOT NULL AND distance_km IS NOT NULL AND (isinf(CAST(pallets AS DOUBLE)) OR isinf(CAST(distance_km AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN distance_km IS NOT NULL THEN CAST(pallets AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN pallets IS NOT NULL THEN CAST(distance_km AS DOUBLE) END) AS vy,
       corr((CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(distance_km AS DOUBLE))) OR isnan(avg(CAST(distance_km AS DOUBLE))) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0)), (CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(pallets AS DOUBLE))) OR isnan(avg(CAST(pallets AS DOUBLE))) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'pallets' AS column_x, 'cost' AS column_y,
       regr_count(CAST(cost AS DOUBLE), CAST(pallets AS DOUBLE)) AS n,
       count_if(pallets IS NOT NULL AND cost IS NOT NULL AND (isinf(CAST(pallets AS DOUBLE)) OR isinf(CAST(cost AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN cost IS NOT NULL THEN CAST(pallets AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN pallets IS NOT NULL THEN CAST(cost AS DOUBLE) END) AS vy,
       corr((CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(cost AS DOUBLE))) OR isnan(avg(CAST(cost AS DOUBLE))) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0)), (CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(pallets AS DOUBLE))) OR isnan(avg(CAST(pallets AS DOUBLE))) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'pallets' AS column_x, 'items' AS column_y,
       regr_count(CAST(items AS DOUBLE), CAST(pallets AS DOUBLE)) AS n,
       count_if(pallets IS NOT NULL AND items IS NOT NULL AND (isinf(CAST(pallets AS DOUBLE)) OR isinf(CAST(items AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN items IS NOT NULL THEN CAST(pallets AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN pallets IS NOT NULL THEN CAST(items AS DOUBLE) END) AS vy,
       corr((CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(items AS DOUBLE))) OR isnan(avg(CAST(items AS DOUBLE))) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0)), (CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(pallets AS DOUBLE))) OR isnan(avg(CAST(pallets AS DOUBLE))) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'pallets' AS column_x, 'pallets' AS column_y,
       regr_count(CAST(pallets AS DOUBLE), CAST(pallets AS DOUBLE)) AS n,
       count_if(pallets IS NOT NULL AND pallets IS NOT NULL AND (isinf(CAST(pallets AS DOUBLE)) OR isinf(CAST(pallets AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN pallets IS NOT NULL THEN CAST(pallets AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN pallets IS NOT NULL THEN CAST(pallets AS DOUBLE) END) AS vy,
       corr((CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(pallets AS DOUBLE))) OR isnan(avg(CAST(pallets AS DOUBLE))) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0)), (CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(pallets AS DOUBLE))) OR isnan(avg(CAST(pallets AS DOUBLE))) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'pallets' AS column_x, 'delivery_days' AS column_y,
       regr_count(CAST(delivery_days AS DOUBLE), CAST(pallets AS DOUBLE)) AS n,
       count_if(pallets IS NOT NULL AND delivery_days IS NOT NULL AND (isinf(CAST(pallets AS DOUBLE)) OR isinf(CAST(delivery_days AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN delivery_days IS NOT NULL THEN CAST(pallets AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN pallets IS NOT NULL THEN CAST(delivery_days AS DOUBLE) END) AS vy,
       corr((CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(delivery_days AS DOUBLE))) OR isnan(avg(CAST(delivery_days AS DOUBLE))) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0)), (CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(pallets AS DOUBLE))) OR isnan(avg(CAST(pallets AS DOUBLE))) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'delivery_days' AS column_x, 'file_id' AS column_y,
       regr_count(CAST(file_id AS DOUBLE), CAST(delivery_days AS DOUBLE)) AS n,
       count_if(delivery_days IS NOT NULL AND file_id IS NOT NULL AND (isinf(CAST(delivery_days AS DOUBLE)) OR isinf(CAST(file_id AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN file_id IS NOT NULL THEN CAST(delivery_days AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN delivery_days IS NOT NULL THEN CAST(file_id AS DOUBLE) END) AS vy,
       corr((CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(file_id AS DOUBLE))) OR isnan(avg(CAST(file_id AS DOUBLE))) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0)), (CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(delivery_days AS DOUBLE))) OR isnan(avg(CAST(delivery_days AS DOUBLE))) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'delivery_days' AS column_x, 'weight_kg' AS column_y,
       regr_count(CAST(weight_kg AS DOUBLE), CAST(delivery_days AS DOUBLE)) AS n,
       count_if(delivery_days IS NOT NULL AND weight_kg IS NOT NULL AND (isinf(CAST(delivery_days AS DOUBLE)) OR isinf(CAST(weight_kg AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN weight_kg IS NOT NULL THEN CAST(delivery_days AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN delivery_days IS NOT NULL THEN CAST(weight_kg AS DOUBLE) END) AS vy,
       corr((CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(weight_kg AS DOUBLE))) OR isnan(avg(CAST(weight_kg AS DOUBLE))) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0)), (CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(delivery_days AS DOUBLE))) OR isnan(avg(CAST(delivery_days AS DOUBLE))) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'delivery_days' AS column_x, 'distance_km' AS column_y,
       regr_count(CAST(distance_km AS DOUBLE), CAST(delivery_days AS DOUBLE)) AS n,
       count_if(delivery_days IS NOT NULL AND distance_km IS NOT NULL AND (isinf(CAST(delivery_days AS DOUBLE)) OR isinf(CAST(distance_km AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN distance_km IS NOT NULL THEN CAST(delivery_days AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN delivery_days IS NOT NULL THEN CAST(distance_km AS DOUBLE) END) AS vy,
       corr((CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(distance_km AS DOUBLE))) OR isnan(avg(CAST(distance_km AS DOUBLE))) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0)), (CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(delivery_days AS DOUBLE))) OR isnan(avg(CAST(delivery_days AS DOUBLE))) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'delivery_days' AS column_x, 'cost' AS column_y,
       regr_count(CAST(cost AS DOUBLE), CAST(delivery_days AS DOUBLE)) AS n,
       count_if(delivery_days IS NOT NULL AND cost IS NOT NULL AND (isinf(CAST(delivery_days AS DOUBLE)) OR isinf(CAST(cost AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN cost IS NOT NULL THEN CAST(delivery_days AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN delivery_days IS NOT NULL THEN CAST(cost AS DOUBLE) END) AS vy,
       corr((CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(cost AS DOUBLE))) OR isnan(avg(CAST(cost AS DOUBLE))) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0)), (CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(delivery_days AS DOUBLE))) OR isnan(avg(CAST(delivery_days AS DOUBLE))) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'delivery_days' AS column_x, 'items' AS column_y,
       regr_count(CAST(items AS DOUBLE), CAST(delivery_days AS DOUBLE)) AS n,
       count_if(delivery_days IS NOT NULL AND items IS NOT NULL AND (isinf(CAST(delivery_days AS DOUBLE)) OR isinf(CAST(items AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN items IS NOT NULL THEN CAST(delivery_days AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN delivery_days IS NOT NULL THEN CAST(items AS DOUBLE) END) AS vy,
       corr((CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(items AS DOUBLE))) OR isnan(avg(CAST(items AS DOUBLE))) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0)), (CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(delivery_days AS DOUBLE))) OR isnan(avg(CAST(delivery_days AS DOUBLE))) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'delivery_days' AS column_x, 'pallets' AS column_y,
       regr_count(CAST(pallets AS DOUBLE), CAST(delivery_days AS DOUBLE)) AS n,
       count_if(delivery_days IS NOT NULL AND pallets IS NOT NULL AND (isinf(CAST(delivery_days AS DOUBLE)) OR isinf(CAST(pallets AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN pallets IS NOT NULL THEN CAST(delivery_days AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN delivery_days IS NOT NULL THEN CAST(pallets AS DOUBLE) END) AS vy,
       corr((CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(pallets AS DOUBLE))) OR isnan(avg(CAST(pallets AS DOUBLE))) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0)), (CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(delivery_days AS DOUBLE))) OR isnan(avg(CAST(delivery_days AS DOUBLE))) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0))) AS c
FROM s
UNION ALL SELECT 'delivery_days' AS column_x, 'delivery_days' AS column_y,
       regr_count(CAST(delivery_days AS DOUBLE), CAST(delivery_days AS DOUBLE)) AS n,
       count_if(delivery_days IS NOT NULL AND delivery_days IS NOT NULL AND (isinf(CAST(delivery_days AS DOUBLE)) OR isinf(CAST(delivery_days AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN delivery_days IS NOT NULL THEN CAST(delivery_days AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN delivery_days IS NOT NULL THEN CAST(delivery_days AS DOUBLE) END) AS vy,
       corr((CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(delivery_days AS DOUBLE))) OR isnan(avg(CAST(delivery_days AS DOUBLE))) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0)), (CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(delivery_days AS DOUBLE))) OR isnan(avg(CAST(delivery_days AS DOUBLE))) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0))) AS c
FROM s)
SELECT column_x, column_y,
       CASE WHEN n < 2 OR n_inf > 0 OR vx IS NULL OR vy IS NULL OR vx = 0 OR vy = 0 OR c IS NULL OR isnan(c) THEN NULL
            WHEN column_x = column_y THEN 1.0 ELSE c END AS corr
FROM p
