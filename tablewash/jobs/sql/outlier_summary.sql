-- Interquartile outlier counts and fences (k = 1.5) per numeric column of shipments.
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
fz AS (SELECT "column", nn, q1, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q WHERE nn >= 1 AND q3 <> q1 AND NOT isnan(q3 - q1)),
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
o AS (SELECT fz.column, count_if(lv.x < fz.lo OR lv.x > fz.hi) AS outliers FROM fz JOIN lv ON lv.column = fz.column GROUP BY fz.column)
SELECT fz.column, o.outliers, (CASE WHEN (CAST(o.outliers AS DOUBLE) / fz.nn * 100) IS NULL OR isnan(CAST((CAST(o.outliers AS DOUBLE) / fz.nn * 100) AS DOUBLE)) OR isinf(CAST((CAST(o.outliers AS DOUBLE) / fz.nn * 100) AS DOUBLE)) THEN CAST((CAST(o.outliers AS DOUBLE) / fz.nn * 100) AS DOUBLE) WHEN abs(CAST((CAST(o.outliers AS DOUBLE) / fz.nn * 100) AS DOUBLE)) >= 1e17 THEN CAST((CAST(o.outliers AS DOUBLE) / fz.nn * 100) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CAST(o.outliers AS DOUBLE) / fz.nn * 100) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) + 0.0 END) AS outlier_pct,
       (CASE WHEN (fz.lo) IS NULL OR isnan(CAST((fz.lo) AS DOUBLE)) OR isinf(CAST((fz.lo) AS DOUBLE)) THEN CAST((fz.lo) AS DOUBLE) WHEN abs(CAST((fz.lo) AS DOUBLE)) >= 1e17 THEN CAST((fz.lo) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((fz.lo) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) + 0.0 END) AS lower_bound, (CASE WHEN (fz.hi) IS NULL OR isnan(CAST((fz.hi) AS DOUBLE)) OR isinf(CAST((fz.hi) AS DOUBLE)) THEN CAST((fz.hi) AS DOUBLE) WHEN abs(CAST((fz.hi) AS DOUBLE)) >= 1e17 THEN CAST((fz.hi) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((fz.hi) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) + 0.0 END) AS upper_bound
FROM fz JOIN o ON o.column = fz.column
