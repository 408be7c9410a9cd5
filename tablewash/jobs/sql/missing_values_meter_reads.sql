-- Columns of the current meter readings with gaps, most missing first, with the first five gap rows in reading_id order.
WITH m AS (
  SELECT reading_id, meter_id, read_at, received_at,
         CASE WHEN isnan(kwh) THEN NULL ELSE kwh END AS kwh,
         CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
         unit, quality_flag
  FROM meter_reads),
latest AS (
  SELECT * FROM (SELECT m.*, row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) AS k FROM m) WHERE k = 1),
p AS (SELECT *, row_number() OVER (ORDER BY reading_id) AS pos FROM latest),
n AS (SELECT count(*) AS n_rows FROM latest),
gaps AS (
  SELECT 'meter_id' AS "column", 0 AS col_pos, pos FROM p WHERE meter_id IS NULL
  UNION ALL
  SELECT 'read_at' AS "column", 1 AS col_pos, pos FROM p WHERE read_at IS NULL
  UNION ALL
  SELECT 'received_at' AS "column", 2 AS col_pos, pos FROM p WHERE received_at IS NULL
  UNION ALL
  SELECT 'kwh' AS "column", 3 AS col_pos, pos FROM p WHERE kwh IS NULL
  UNION ALL
  SELECT 'temperature_c' AS "column", 4 AS col_pos, pos FROM p WHERE temperature_c IS NULL
  UNION ALL
  SELECT 'unit' AS "column", 5 AS col_pos, pos FROM p WHERE unit IS NULL
  UNION ALL
  SELECT 'quality_flag' AS "column", 6 AS col_pos, pos FROM p WHERE quality_flag IS NULL),
ranked AS (SELECT "column", col_pos, pos, row_number() OVER (PARTITION BY "column" ORDER BY pos) AS k FROM gaps),
per_col AS (
  SELECT "column", min(col_pos) AS col_pos, count(*) AS missing,
         string_agg(CAST(pos AS VARCHAR), ', ' ORDER BY pos) FILTER (WHERE k <= 5) AS firsts
  FROM ranked GROUP BY "column")
SELECT "column", missing, (CASE WHEN (CAST(missing AS DOUBLE) / n_rows * 100) IS NULL OR isnan(CAST((CAST(missing AS DOUBLE) / n_rows * 100) AS DOUBLE)) OR isinf(CAST((CAST(missing AS DOUBLE) / n_rows * 100) AS DOUBLE)) THEN CAST((CAST(missing AS DOUBLE) / n_rows * 100) AS DOUBLE) WHEN abs(CAST((CAST(missing AS DOUBLE) / n_rows * 100) AS DOUBLE)) >= 1e17 THEN CAST((CAST(missing AS DOUBLE) / n_rows * 100) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CAST(missing AS DOUBLE) / n_rows * 100) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) + 0.0 END) AS missing_pct,
       firsts || CASE WHEN missing > 5 THEN '... (+' || CAST(missing - 5 AS VARCHAR) || ')' ELSE '' END AS row_numbers,
       CAST(row_number() OVER (ORDER BY missing DESC, col_pos) AS INTEGER) AS report_rank
FROM per_col, n
