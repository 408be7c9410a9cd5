-- Rows, gaps, duplicates and quality score of shipments per source file.
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments),
q AS (
  SELECT file_id, 'weight_kg' AS col, count(weight_kg) AS nn, quantile_cont(CAST(weight_kg AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(weight_kg AS DOUBLE), 0.75) AS q3 FROM s GROUP BY file_id
  UNION ALL
  SELECT file_id, 'distance_km' AS col, count(distance_km) AS nn, quantile_cont(CAST(distance_km AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(distance_km AS DOUBLE), 0.75) AS q3 FROM s GROUP BY file_id
  UNION ALL
  SELECT file_id, 'cost' AS col, count(cost) AS nn, quantile_cont(CAST(cost AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(cost AS DOUBLE), 0.75) AS q3 FROM s GROUP BY file_id
  UNION ALL
  SELECT file_id, 'items' AS col, count(items) AS nn, quantile_cont(CAST(items AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(items AS DOUBLE), 0.75) AS q3 FROM s GROUP BY file_id
  UNION ALL
  SELECT file_id, 'pallets' AS col, count(pallets) AS nn, quantile_cont(CAST(pallets AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(pallets AS DOUBLE), 0.75) AS q3 FROM s GROUP BY file_id
  UNION ALL
  SELECT file_id, 'delivery_days' AS col, count(delivery_days) AS nn, quantile_cont(CAST(delivery_days AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(delivery_days AS DOUBLE), 0.75) AS q3 FROM s GROUP BY file_id),
fz AS (SELECT file_id, col, nn, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q WHERE nn >= 4 AND q3 <> q1 AND NOT isnan(q3 - q1)),
lv AS (
  SELECT file_id, 'weight_kg' AS col, CAST(weight_kg AS DOUBLE) AS x FROM s
  UNION ALL
  SELECT file_id, 'distance_km' AS col, CAST(distance_km AS DOUBLE) AS x FROM s
  UNION ALL
  SELECT file_id, 'cost' AS col, CAST(cost AS DOUBLE) AS x FROM s
  UNION ALL
  SELECT file_id, 'items' AS col, CAST(items AS DOUBLE) AS x FROM s
  UNION ALL
  SELECT file_id, 'pallets' AS col, CAST(pallets AS DOUBLE) AS x FROM s
  UNION ALL
  SELECT file_id, 'delivery_days' AS col, CAST(delivery_days AS DOUBLE) AS x FROM s),
o AS (SELECT fz.file_id, fz.col, min(fz.nn) AS nn, count_if(lv.x < fz.lo OR lv.x > fz.hi) AS outliers
      FROM fz JOIN lv ON lv.file_id = fz.file_id AND lv.col = fz.col GROUP BY fz.file_id, fz.col),
pen AS (SELECT file_id, avg(CAST(outliers AS DOUBLE) / nn) AS p FROM o GROUP BY file_id),
b AS (SELECT file_id, count(*) AS n_rows, count_if(shipment_ref IS NULL) + count_if(warehouse IS NULL) + count_if(carrier IS NULL) + count_if(weight_kg IS NULL) + count_if(distance_km IS NULL) + count_if(cost IS NULL) + count_if(items IS NULL) + count_if(pallets IS NULL) + count_if(delivery_days IS NULL) + count_if(is_express IS NULL) + count_if(shipped_at IS NULL) + count_if(status IS NULL) + count_if(notes IS NULL) AS missing FROM s GROUP BY file_id),
d AS (SELECT file_id, count(*) AS n_distinct FROM (SELECT DISTINCT file_id, shipment_ref, warehouse, carrier, weight_kg, distance_km, cost, items, pallets, delivery_days, is_express, shipped_at, status, notes FROM s) GROUP BY file_id)
SELECT b.file_id, b.n_rows, b.missing, b.n_rows - d.n_distinct AS duplicates,
       greatest(0.0, least(100.0, (CASE WHEN (100 - CAST(40 * b.missing AS DOUBLE) / (b.n_rows * 13) - CAST(30 * (b.n_rows - d.n_distinct) AS DOUBLE) / b.n_rows - 30 * CAST(coalesce(pen.p, 0) AS DOUBLE)) IS NULL OR isnan(CAST((100 - CAST(40 * b.missing AS DOUBLE) / (b.n_rows * 13) - CAST(30 * (b.n_rows - d.n_distinct) AS DOUBLE) / b.n_rows - 30 * CAST(coalesce(pen.p, 0) AS DOUBLE)) AS DOUBLE)) OR isinf(CAST((100 - CAST(40 * b.missing AS DOUBLE) / (b.n_rows * 13) - CAST(30 * (b.n_rows - d.n_distinct) AS DOUBLE) / b.n_rows - 30 * CAST(coalesce(pen.p, 0) AS DOUBLE)) AS DOUBLE)) THEN CAST((100 - CAST(40 * b.missing AS DOUBLE) / (b.n_rows * 13) - CAST(30 * (b.n_rows - d.n_distinct) AS DOUBLE) / b.n_rows - 30 * CAST(coalesce(pen.p, 0) AS DOUBLE)) AS DOUBLE) WHEN abs(CAST((100 - CAST(40 * b.missing AS DOUBLE) / (b.n_rows * 13) - CAST(30 * (b.n_rows - d.n_distinct) AS DOUBLE) / b.n_rows - 30 * CAST(coalesce(pen.p, 0) AS DOUBLE)) AS DOUBLE)) >= 1e17 THEN CAST((100 - CAST(40 * b.missing AS DOUBLE) / (b.n_rows * 13) - CAST(30 * (b.n_rows - d.n_distinct) AS DOUBLE) / b.n_rows - 30 * CAST(coalesce(pen.p, 0) AS DOUBLE)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((100 - CAST(40 * b.missing AS DOUBLE) / (b.n_rows * 13) - CAST(30 * (b.n_rows - d.n_distinct) AS DOUBLE) / b.n_rows - 30 * CAST(coalesce(pen.p, 0) AS DOUBLE)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 1) AS DOUBLE) + 0.0 END))) AS quality_score
FROM b JOIN d ON d.file_id = b.file_id LEFT JOIN pen ON pen.file_id = b.file_id
