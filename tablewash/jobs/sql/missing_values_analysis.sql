-- Columns of shipments with gaps, most missing first, with the first five gap rows.
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments),
p AS (SELECT *, row_number() OVER (ORDER BY row_id) AS pos FROM s),
n AS (SELECT count(*) AS n_rows FROM s),
gaps AS (
  SELECT 'file_id' AS "column", 0 AS col_pos, pos FROM p WHERE file_id IS NULL
  UNION ALL
  SELECT 'shipment_ref' AS "column", 1 AS col_pos, pos FROM p WHERE shipment_ref IS NULL
  UNION ALL
  SELECT 'warehouse' AS "column", 2 AS col_pos, pos FROM p WHERE warehouse IS NULL
  UNION ALL
  SELECT 'carrier' AS "column", 3 AS col_pos, pos FROM p WHERE carrier IS NULL
  UNION ALL
  SELECT 'weight_kg' AS "column", 4 AS col_pos, pos FROM p WHERE weight_kg IS NULL
  UNION ALL
  SELECT 'distance_km' AS "column", 5 AS col_pos, pos FROM p WHERE distance_km IS NULL
  UNION ALL
  SELECT 'cost' AS "column", 6 AS col_pos, pos FROM p WHERE cost IS NULL
  UNION ALL
  SELECT 'items' AS "column", 7 AS col_pos, pos FROM p WHERE items IS NULL
  UNION ALL
  SELECT 'pallets' AS "column", 8 AS col_pos, pos FROM p WHERE pallets IS NULL
  UNION ALL
  SELECT 'delivery_days' AS "column", 9 AS col_pos, pos FROM p WHERE delivery_days IS NULL
  UNION ALL
  SELECT 'is_express' AS "column", 10 AS col_pos, pos FROM p WHERE is_express IS NULL
  UNION ALL
  SELECT 'shipped_at' AS "column", 11 AS col_pos, pos FROM p WHERE shipped_at IS NULL
  UNION ALL
  SELECT 'status' AS "column", 12 AS col_pos, pos FROM p WHERE status IS NULL
  UNION ALL
  SELECT 'notes' AS "column", 13 AS col_pos, pos FROM p WHERE notes IS NULL),
ranked AS (SELECT "column", col_pos, pos, row_number() OVER (PARTITION BY "column" ORDER BY pos) AS k FROM gaps),
per_col AS (
  SELECT "column", min(col_pos) AS col_pos, count(*) AS missing,
         string_agg(CAST(pos AS VARCHAR), ', ' ORDER BY pos) FILTER (WHERE k <= 5) AS firsts
  FROM ranked GROUP BY "column")
SELECT "column", missing, (CASE WHEN (CAST(missing AS DOUBLE) / n_rows * 100) IS NULL OR isnan(CAST((CAST(missing AS DOUBLE) / n_rows * 100) AS DOUBLE)) OR isinf(CAST((CAST(missing AS DOUBLE) / n_rows * 100) AS DOUBLE)) THEN CAST((CAST(missing AS DOUBLE) / n_rows * 100) AS DOUBLE) WHEN abs(CAST((CAST(missing AS DOUBLE) / n_rows * 100) AS DOUBLE)) >= 1e17 THEN CAST((CAST(missing AS DOUBLE) / n_rows * 100) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CAST(missing AS DOUBLE) / n_rows * 100) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) + 0.0 END) AS missing_pct,
       firsts || CASE WHEN missing > 5 THEN '... (+' || CAST(missing - 5 AS VARCHAR) || ')' ELSE '' END AS row_numbers,
       CAST(row_number() OVER (ORDER BY missing DESC, col_pos) AS INTEGER) AS report_rank
FROM per_col, n
