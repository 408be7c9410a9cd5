-- Pearson correlation of meter_id, kwh and temperature_c over the current readings.
WITH m AS (
  SELECT reading_id, meter_id, read_at, received_at,
         CASE WHEN isnan(kwh) THEN NULL ELSE kwh END AS kwh,
         CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
         unit, quality_flag
  FROM meter_reads),
latest AS (
  SELECT * FROM (SELECT m.*, row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) AS k FROM m) WHERE k = 1),
p AS (
SELECT 'meter_id' AS column_x, 'meter_id' AS column_y,
       regr_count(CAST(meter_id AS DOUBLE), CAST(meter_id AS DOUBLE)) AS n,
       count_if(meter_id IS NOT NULL AND meter_id IS NOT NULL AND (isinf(CAST(meter_id AS DOUBLE)) OR isinf(CAST(meter_id AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN meter_id IS NOT NULL THEN CAST(meter_id AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN meter_id IS NOT NULL THEN CAST(meter_id AS DOUBLE) END) AS vy,
       corr((CAST(meter_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(meter_id AS DOUBLE))) OR isnan(avg(CAST(meter_id AS DOUBLE))) THEN 0 ELSE CAST(avg(meter_id) AS DOUBLE) END FROM latest), 0)), (CAST(meter_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(meter_id AS DOUBLE))) OR isnan(avg(CAST(meter_id AS DOUBLE))) THEN 0 ELSE CAST(avg(meter_id) AS DOUBLE) END FROM latest), 0))) AS c
FROM latest
UNION ALL SELECT 'meter_id' AS column_x, 'kwh' AS column_y,
       regr_count(CAST(kwh AS DOUBLE), CAST(meter_id AS DOUBLE)) AS n,
       count_if(meter_id IS NOT NULL AND kwh IS NOT NULL AND (isinf(CAST(meter_id AS DOUBLE)) OR isinf(CAST(kwh AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN kwh IS NOT NULL THEN CAST(meter_id AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN meter_id IS NOT NULL THEN CAST(kwh AS DOUBLE) END) AS vy,
       corr((CAST(kwh AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(kwh AS DOUBLE))) OR isnan(avg(CAST(kwh AS DOUBLE))) THEN 0 ELSE CAST(avg(kwh) AS DOUBLE) END FROM latest), 0)), (CAST(meter_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(meter_id AS DOUBLE))) OR isnan(avg(CAST(meter_id AS DOUBLE))) THEN 0 ELSE CAST(avg(meter_id) AS DOUBLE) END FROM latest), 0))) AS c
FROM latest
UNION ALL SELECT 'meter_id' AS column_x, 'temperature_c' AS column_y,
       regr_count(CAST(temperature_c AS DOUBLE), CAST(meter_id AS DOUBLE)) AS n,
       count_if(meter_id IS NOT NULL AND temperature_c IS NOT NULL AND (isinf(CAST(meter_id AS DOUBLE)) OR isinf(CAST(temperature_c AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN temperature_c IS NOT NULL THEN CAST(meter_id AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN meter_id IS NOT NULL THEN CAST(temperature_c AS DOUBLE) END) AS vy,
       corr((CAST(temperature_c AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(temperature_c AS DOUBLE))) OR isnan(avg(CAST(temperature_c AS DOUBLE))) THEN 0 ELSE CAST(avg(temperature_c) AS DOUBLE) END FROM latest), 0)), (CAST(meter_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(meter_id AS DOUBLE))) OR isnan(avg(CAST(meter_id AS DOUBLE))) THEN 0 ELSE CAST(avg(meter_id) AS DOUBLE) END FROM latest), 0))) AS c
FROM latest
UNION ALL SELECT 'kwh' AS column_x, 'meter_id' AS column_y,
       regr_count(CAST(meter_id AS DOUBLE), CAST(kwh AS DOUBLE)) AS n,
       count_if(kwh IS NOT NULL AND meter_id IS NOT NULL AND (isinf(CAST(kwh AS DOUBLE)) OR isinf(CAST(meter_id AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN meter_id IS NOT NULL THEN CAST(kwh AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN kwh IS NOT NULL THEN CAST(meter_id AS DOUBLE) END) AS vy,
       corr((CAST(meter_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(meter_id AS DOUBLE))) OR isnan(avg(CAST(meter_id AS DOUBLE))) THEN 0 ELSE CAST(avg(meter_id) AS DOUBLE) END FROM latest), 0)), (CAST(kwh AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(kwh AS DOUBLE))) OR isnan(avg(CAST(kwh AS DOUBLE))) THEN 0 ELSE CAST(avg(kwh) AS DOUBLE) END FROM latest), 0))) AS c
FROM latest
UNION ALL SELECT 'kwh' AS column_x, 'kwh' AS column_y,
       regr_count(CAST(kwh AS DOUBLE), CAST(kwh AS DOUBLE)) AS n,
       count_if(kwh IS NOT NULL AND kwh IS NOT NULL AND (isinf(CAST(kwh AS DOUBLE)) OR isinf(CAST(kwh AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN kwh IS NOT NULL THEN CAST(kwh AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN kwh IS NOT NULL THEN CAST(kwh AS DOUBLE) END) AS vy,
       corr((CAST(kwh AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(kwh AS DOUBLE))) OR isnan(avg(CAST(kwh AS DOUBLE))) THEN 0 ELSE CAST(avg(kwh) AS DOUBLE) END FROM latest), 0)), (CAST(kwh AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(kwh AS DOUBLE))) OR isnan(avg(CAST(kwh AS DOUBLE))) THEN 0 ELSE CAST(avg(kwh) AS DOUBLE) END FROM latest), 0))) AS c
FROM latest
UNION ALL SELECT 'kwh' AS column_x, 'temperature_c' AS column_y,
       regr_count(CAST(temperature_c AS DOUBLE), CAST(kwh AS DOUBLE)) AS n,
       count_if(kwh IS NOT NULL AND temperature_c IS NOT NULL AND (isinf(CAST(kwh AS DOUBLE)) OR isinf(CAST(temperature_c AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN temperature_c IS NOT NULL THEN CAST(kwh AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN kwh IS NOT NULL THEN CAST(temperature_c AS DOUBLE) END) AS vy,
       corr((CAST(temperature_c AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(temperature_c AS DOUBLE))) OR isnan(avg(CAST(temperature_c AS DOUBLE))) THEN 0 ELSE CAST(avg(temperature_c) AS DOUBLE) END FROM latest), 0)), (CAST(kwh AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(kwh AS DOUBLE))) OR isnan(avg(CAST(kwh AS DOUBLE))) THEN 0 ELSE CAST(avg(kwh) AS DOUBLE) END FROM latest), 0))) AS c
FROM latest
UNION ALL SELECT 'temperature_c' AS column_x, 'meter_id' AS column_y,
       regr_count(CAST(meter_id AS DOUBLE), CAST(temperature_c AS DOUBLE)) AS n,
       count_if(temperature_c IS NOT NULL AND meter_id IS NOT NULL AND (isinf(CAST(temperature_c AS DOUBLE)) OR isinf(CAST(meter_id AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN meter_id IS NOT NULL THEN CAST(temperature_c AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN temperature_c IS NOT NULL THEN CAST(meter_id AS DOUBLE) END) AS vy,
       corr((CAST(meter_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(meter_id AS DOUBLE))) OR isnan(avg(CAST(meter_id AS DOUBLE))) THEN 0 ELSE CAST(avg(meter_id) AS DOUBLE) END FROM latest), 0)), (CAST(temperature_c AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(temperature_c AS DOUBLE))) OR isnan(avg(CAST(temperature_c AS DOUBLE))) THEN 0 ELSE CAST(avg(temperature_c) AS DOUBLE) END FROM latest), 0))) AS c
FROM latest
UNION ALL SELECT 'temperature_c' AS column_x, 'kwh' AS column_y,
       regr_count(CAST(kwh AS DOUBLE), CAST(temperature_c AS DOUBLE)) AS n,
       count_if(temperature_c IS NOT NULL AND kwh IS NOT NULL AND (isinf(CAST(temperature_c AS DOUBLE)) OR isinf(CAST(kwh AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN kwh IS NOT NULL THEN CAST(temperature_c AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN temperature_c IS NOT NULL THEN CAST(kwh AS DOUBLE) END) AS vy,
       corr((CAST(kwh AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(kwh AS DOUBLE))) OR isnan(avg(CAST(kwh AS DOUBLE))) THEN 0 ELSE CAST(avg(kwh) AS DOUBLE) END FROM latest), 0)), (CAST(temperature_c AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(temperature_c AS DOUBLE))) OR isnan(avg(CAST(temperature_c AS DOUBLE))) THEN 0 ELSE CAST(avg(temperature_c) AS DOUBLE) END FROM latest), 0))) AS c
FROM latest
UNION ALL SELECT 'temperature_c' AS column_x, 'temperature_c' AS column_y,
       regr_count(CAST(temperature_c AS DOUBLE), CAST(temperature_c AS DOUBLE)) AS n,
       count_if(temperature_c IS NOT NULL AND temperature_c IS NOT NULL AND (isinf(CAST(temperature_c AS DOUBLE)) OR isinf(CAST(temperature_c AS DOUBLE)))) AS n_inf,
       var_pop(CASE WHEN temperature_c IS NOT NULL THEN CAST(temperature_c AS DOUBLE) END) AS vx,
       var_pop(CASE WHEN temperature_c IS NOT NULL THEN CAST(temperature_c AS DOUBLE) END) AS vy,
       corr((CAST(temperature_c AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(temperature_c AS DOUBLE))) OR isnan(avg(CAST(temperature_c AS DOUBLE))) THEN 0 ELSE CAST(avg(temperature_c) AS DOUBLE) END FROM latest), 0)), (CAST(temperature_c AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(avg(CAST(temperature_c AS DOUBLE))) OR isnan(avg(CAST(temperature_c AS DOUBLE))) THEN 0 ELSE CAST(avg(temperature_c) AS DOUBLE) END FROM latest), 0))) AS c
FROM latest)
SELECT column_x, column_y,
       CASE WHEN n < 2 OR n_inf > 0 OR vx IS NULL OR vy IS NULL OR vx = 0 OR vy = 0 OR c IS NULL OR isnan(c) THEN NULL
            WHEN column_x = column_y THEN 1.0 ELSE c END AS corr
FROM p
