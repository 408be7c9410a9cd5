-- Headline quality figures of meter_reads as delivered; all eight columns are data.
WITH m AS (
  SELECT reading_id, meter_id, read_at, received_at,
         CASE WHEN isnan(kwh) THEN NULL ELSE kwh END AS kwh,
         CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
         unit, quality_flag
  FROM meter_reads),
q AS (
  SELECT 'reading_id' AS col, count(reading_id) AS nn, quantile_cont(CAST(reading_id AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(reading_id AS DOUBLE), 0.75) AS q3 FROM m
  UNION ALL
  SELECT 'meter_id' AS col, count(meter_id) AS nn, quantile_cont(CAST(meter_id AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(meter_id AS DOUBLE), 0.75) AS q3 FROM m
  UNION ALL
  SELECT 'kwh' AS col, count(kwh) AS nn, quantile_cont(CAST(kwh AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(kwh AS DOUBLE), 0.75) AS q3 FROM m
  UNION ALL
  SELECT 'temperature_c' AS col, count(temperature_c) AS nn, quantile_cont(CAST(temperature_c AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(temperature_c AS DOUBLE), 0.75) AS q3 FROM m),
fz AS (SELECT col, nn, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q WHERE nn >= 4 AND q3 <> q1),
lv AS (
  SELECT 'reading_id' AS col, CAST(reading_id AS DOUBLE) AS x FROM m
  UNION ALL
  SELECT 'meter_id' AS col, CAST(meter_id AS DOUBLE) AS x FROM m
  UNION ALL
  SELECT 'kwh' AS col, CAST(kwh AS DOUBLE) AS x FROM m
  UNION ALL
  SELECT 'temperature_c' AS col, CAST(temperature_c AS DOUBLE) AS x FROM m),
o AS (SELECT fz.col, min(fz.nn) AS nn, count_if(lv.x < fz.lo OR lv.x > fz.hi) AS outliers FROM fz JOIN lv ON lv.col = fz.col GROUP BY fz.col),
pen AS (SELECT coalesce(avg(CAST(outliers AS DOUBLE) / nn), 0) AS p FROM o),
f AS (SELECT count(*) AS n_rows, count_if(reading_id IS NULL) + count_if(meter_id IS NULL) + count_if(read_at IS NULL) + count_if(received_at IS NULL) + count_if(kwh IS NULL) + count_if(temperature_c IS NULL) + count_if(unit IS NULL) + count_if(quality_flag IS NULL) AS missing FROM m),
d AS (SELECT count(*) AS n_distinct FROM (SELECT DISTINCT * FROM m))
SELECT n_rows, CAST(8 AS INTEGER) AS n_columns, missing, n_rows - n_distinct AS duplicates,
       greatest(0.0, least(100.0, (CASE WHEN (100 - CAST(40 * missing AS DOUBLE) / (n_rows * 8) - CAST(30 * (n_rows - n_distinct) AS DOUBLE) / n_rows - 30 * CAST(p AS DOUBLE)) IS NULL OR isnan(CAST((100 - CAST(40 * missing AS DOUBLE) / (n_rows * 8) - CAST(30 * (n_rows - n_distinct) AS DOUBLE) / n_rows - 30 * CAST(p AS DOUBLE)) AS DOUBLE)) OR isinf(CAST((100 - CAST(40 * missing AS DOUBLE) / (n_rows * 8) - CAST(30 * (n_rows - n_distinct) AS DOUBLE) / n_rows - 30 * CAST(p AS DOUBLE)) AS DOUBLE)) THEN CAST((100 - CAST(40 * missing AS DOUBLE) / (n_rows * 8) - CAST(30 * (n_rows - n_distinct) AS DOUBLE) / n_rows - 30 * CAST(p AS DOUBLE)) AS DOUBLE) WHEN abs(CAST((100 - CAST(40 * missing AS DOUBLE) / (n_rows * 8) - CAST(30 * (n_rows - n_distinct) AS DOUBLE) / n_rows - 30 * CAST(p AS DOUBLE)) AS DOUBLE)) >= 1e17 THEN CAST((100 - CAST(40 * missing AS DOUBLE) / (n_rows * 8) - CAST(30 * (n_rows - n_distinct) AS DOUBLE) / n_rows - 30 * CAST(p AS DOUBLE)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((100 - CAST(40 * missing AS DOUBLE) / (n_rows * 8) - CAST(30 * (n_rows - n_distinct) AS DOUBLE) / n_rows - 30 * CAST(p AS DOUBLE)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 1) AS DOUBLE) + 0.0 END))) AS quality_score
FROM f, d, pen
