-- The 0-100 quality score of shipments.
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments),
q AS (
  SELECT 'file_id' AS "column", count(file_id) AS nn, quantile_cont(CAST(file_id AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(file_id AS DOUBLE), 0.75) AS q3 FROM s
  UNION ALL
  SELECT 'weight_kg' AS "column", count(weight_kg) AS nn, quantile_cont(CAST(weight_kg AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(weight_kg AS DOUBLE), 0.75) AS q3 FROM s
  UNION ALL
  SELECT 'distance_km' AS "column", count(distance_km) AS nn, quantile_cont(CAST(distance_km AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(distance_km AS DOUBLE), 0.75) AS q3 FROM s
  UNION ALL
  SELECT 'cost' AS "column", count(cost) AS nn, quantile_cont(CAST(cost AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(cost AS DOUBLE), 0.75) AS q3 FROM s
  UNION ALL
  SELECT 'items' AS "column", count(items) AS nn, quantile_cont(CAST(items AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(items AS DOUBLE), 0.75) AS q3 FROM s
  UNION ALL
  SELECT 'pallets' AS "column", count(pallets) AS nn, quantile_cont(CAST(pallets AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(pallets AS DOUBLE), 0.75) AS q3 FROM s
  UNION ALL
  SELECT 'delivery_days' AS "column", count(delivery_days) AS nn, quantile_cont(CAST(delivery_days AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(delivery_days AS DOUBLE), 0.75) AS q3 FROM s),
fz AS (SELECT "column", nn, q1, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q WHERE nn >= 4 AND q3 <> q1 AND NOT isnan(q3 - q1)),
lv AS (
  SELECT 'file_id' AS "column", CAST(file_id AS DOUBLE) AS x FROM s
  UNION ALL
  SELECT 'weight_kg' AS "column", CAST(weight_kg AS DOUBLE) AS x FROM s
  UNION ALL
  SELECT 'distance_km' AS "column", CAST(distance_km AS DOUBLE) AS x FROM s
  UNION ALL
  SELECT 'cost' AS "column", CAST(cost AS DOUBLE) AS x FROM s
  UNION ALL
  SELECT 'items' AS "column", CAST(items AS DOUBLE) AS x FROM s
  UNION ALL
  SELECT 'pallets' AS "column", CAST(pallets AS DOUBLE) AS x FROM s
  UNION ALL
  SELECT 'delivery_days' AS "column", CAST(delivery_days AS DOUBLE) AS x FROM s),
o AS (SELECT fz.column, count_if(lv.x < fz.lo OR lv.x > fz.hi) AS outliers FROM fz JOIN lv ON lv.column = fz.column GROUP BY fz.column),
pen AS (SELECT coalesce(avg(CAST(o.outliers AS DOUBLE) / fz.nn), 0) AS p FROM fz JOIN o ON o.column = fz.column),
f AS (SELECT count(*) AS n_rows, count_if(file_id IS NULL) + count_if(shipment_ref IS NULL) + count_if(warehouse IS NULL) + count_if(carrier IS NULL) + count_if(weight_kg IS NULL) + count_if(distance_km IS NULL) + count_if(cost IS NULL) + count_if(items IS NULL) + count_if(pallets IS NULL) + count_if(delivery_days IS NULL) + count_if(is_express IS NULL) + count_if(shipped_at IS NULL) + count_if(status IS NULL) + count_if(notes IS NULL) AS missing FROM s),
d AS (SELECT count(*) AS n_distinct FROM (SELECT DISTINCT file_id, shipment_ref, warehouse, carrier, weight_kg, distance_km, cost, items, pallets, delivery_days, is_express, shipped_at, status, notes FROM s)),
score AS (
  SELECT n_rows, missing, n_rows - n_distinct AS duplicates,
         CASE WHEN n_rows = 0 THEN 0.0 ELSE greatest(0.0, least(100.0,
           (CASE WHEN (100 - CAST(40 * missing AS DOUBLE) / (n_rows * 14) - CAST(30 * (n_rows - n_distinct) AS DOUBLE) / n_rows - 30 * CAST(p AS DOUBLE)) IS NULL OR isnan(CAST((100 - CAST(40 * missing AS DOUBLE) / (n_rows * 14) - CAST(30 * (n_rows - n_distinct) AS DOUBLE) / n_rows - 30 * CAST(p AS DOUBLE)) AS DOUBLE)) OR isinf(CAST((100 - CAST(40 * missing AS DOUBLE) / (n_rows * 14) - CAST(30 * (n_rows - n_distinct) AS DOUBLE) / n_rows - 30 * CAST(p AS DOUBLE)) AS DOUBLE)) THEN CAST((100 - CAST(40 * missing AS DOUBLE) / (n_rows * 14) - CAST(30 * (n_rows - n_distinct) AS DOUBLE) / n_rows - 30 * CAST(p AS DOUBLE)) AS DOUBLE) WHEN abs(CAST((100 - CAST(40 * missing AS DOUBLE) / (n_rows * 14) - CAST(30 * (n_rows - n_distinct) AS DOUBLE) / n_rows - 30 * CAST(p AS DOUBLE)) AS DOUBLE)) >= 1e17 THEN CAST((100 - CAST(40 * missing AS DOUBLE) / (n_rows * 14) - CAST(30 * (n_rows - n_distinct) AS DOUBLE) / n_rows - 30 * CAST(p AS DOUBLE)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((100 - CAST(40 * missing AS DOUBLE) / (n_rows * 14) - CAST(30 * (n_rows - n_distinct) AS DOUBLE) / n_rows - 30 * CAST(p AS DOUBLE)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 1) AS DOUBLE) + 0.0 END))) END AS quality_score
  FROM f, d, pen)
SELECT quality_score FROM score
