-- Numeric summary of kwh and temperature_c as delivered.
WITH m AS (
  SELECT reading_id, meter_id, read_at, received_at,
         CASE WHEN isnan(kwh) THEN NULL ELSE kwh END AS kwh,
         CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
         unit, quality_flag
  FROM meter_reads)
SELECT 'kwh' AS "column", count(kwh) AS count, count_if(kwh IS NULL) AS missing,
       (CASE WHEN (CASE WHEN isnan(CAST(avg(kwh) AS DOUBLE)) THEN NULL ELSE CAST(avg(kwh) AS DOUBLE) END) IS NULL OR isnan(CAST((CASE WHEN isnan(CAST(avg(kwh) AS DOUBLE)) THEN NULL ELSE CAST(avg(kwh) AS DOUBLE) END) AS DOUBLE)) OR isinf(CAST((CASE WHEN isnan(CAST(avg(kwh) AS DOUBLE)) THEN NULL ELSE CAST(avg(kwh) AS DOUBLE) END) AS DOUBLE)) THEN CAST((CASE WHEN isnan(CAST(avg(kwh) AS DOUBLE)) THEN NULL ELSE CAST(avg(kwh) AS DOUBLE) END) AS DOUBLE) WHEN abs(CAST((CASE WHEN isnan(CAST(avg(kwh) AS DOUBLE)) THEN NULL ELSE CAST(avg(kwh) AS DOUBLE) END) AS DOUBLE)) >= 1e17 THEN CAST((CASE WHEN isnan(CAST(avg(kwh) AS DOUBLE)) THEN NULL ELSE CAST(avg(kwh) AS DOUBLE) END) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CASE WHEN isnan(CAST(avg(kwh) AS DOUBLE)) THEN NULL ELSE CAST(avg(kwh) AS DOUBLE) END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS mean,
       (CASE WHEN (CASE WHEN isnan(stddev_samp(CAST(kwh AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(kwh) AS DOUBLE)) OR isnan(CAST(avg(kwh) AS DOUBLE)) THEN 0 ELSE CAST(avg(kwh) AS DOUBLE) END FROM m), 0))) THEN NULL ELSE stddev_samp(CAST(kwh AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(kwh) AS DOUBLE)) OR isnan(CAST(avg(kwh) AS DOUBLE)) THEN 0 ELSE CAST(avg(kwh) AS DOUBLE) END FROM m), 0)) END) IS NULL OR isnan(CAST((CASE WHEN isnan(stddev_samp(CAST(kwh AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(kwh) AS DOUBLE)) OR isnan(CAST(avg(kwh) AS DOUBLE)) THEN 0 ELSE CAST(avg(kwh) AS DOUBLE) END FROM m), 0))) THEN NULL ELSE stddev_samp(CAST(kwh AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(kwh) AS DOUBLE)) OR isnan(CAST(avg(kwh) AS DOUBLE)) THEN 0 ELSE CAST(avg(kwh) AS DOUBLE) END FROM m), 0)) END) AS DOUBLE)) OR isinf(CAST((CASE WHEN isnan(stddev_samp(CAST(kwh AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(kwh) AS DOUBLE)) OR isnan(CAST(avg(kwh) AS DOUBLE)) THEN 0 ELSE CAST(avg(kwh) AS DOUBLE) END FROM m), 0))) THEN NULL ELSE stddev_samp(CAST(kwh AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(kwh) AS DOUBLE)) OR isnan(CAST(avg(kwh) AS DOUBLE)) THEN 0 ELSE CAST(avg(kwh) AS DOUBLE) END FROM m), 0)) END) AS DOUBLE)) THEN CAST((CASE WHEN isnan(stddev_samp(CAST(kwh AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(kwh) AS DOUBLE)) OR isnan(CAST(avg(kwh) AS DOUBLE)) THEN 0 ELSE CAST(avg(kwh) AS DOUBLE) END FROM m), 0))) THEN NULL ELSE stddev_samp(CAST(kwh AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(kwh) AS DOUBLE)) OR isnan(CAST(avg(kwh) AS DOUBLE)) THEN 0 ELSE CAST(avg(kwh) AS DOUBLE) END FROM m), 0)) END) AS DOUBLE) WHEN abs(CAST((CASE WHEN isnan(stddev_samp(CAST(kwh AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(kwh) AS DOUBLE)) OR isnan(CAST(avg(kwh) AS DOUBLE)) THEN 0 ELSE CAST(avg(kwh) AS DOUBLE) END FROM m), 0))) THEN NULL ELSE stddev_samp(CAST(kwh AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(kwh) AS DOUBLE)) OR isnan(CAST(avg(kwh) AS DOUBLE)) THEN 0 ELSE CAST(avg(kwh) AS DOUBLE) END FROM m), 0)) END) AS DOUBLE)) >= 1e17 THEN CAST((CASE WHEN isnan(stddev_samp(CAST(kwh AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(kwh) AS DOUBLE)) OR isnan(CAST(avg(kwh) AS DOUBLE)) THEN 0 ELSE CAST(avg(kwh) AS DOUBLE) END FROM m), 0))) THEN NULL ELSE stddev_samp(CAST(kwh AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(kwh) AS DOUBLE)) OR isnan(CAST(avg(kwh) AS DOUBLE)) THEN 0 ELSE CAST(avg(kwh) AS DOUBLE) END FROM m), 0)) END) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CASE WHEN isnan(stddev_samp(CAST(kwh AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(kwh) AS DOUBLE)) OR isnan(CAST(avg(kwh) AS DOUBLE)) THEN 0 ELSE CAST(avg(kwh) AS DOUBLE) END FROM m), 0))) THEN NULL ELSE stddev_samp(CAST(kwh AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(kwh) AS DOUBLE)) OR isnan(CAST(avg(kwh) AS DOUBLE)) THEN 0 ELSE CAST(avg(kwh) AS DOUBLE) END FROM m), 0)) END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS std_dev,
       (CASE WHEN (min(CAST(kwh AS DOUBLE))) IS NULL OR isnan(CAST((min(CAST(kwh AS DOUBLE))) AS DOUBLE)) OR isinf(CAST((min(CAST(kwh AS DOUBLE))) AS DOUBLE)) THEN CAST((min(CAST(kwh AS DOUBLE))) AS DOUBLE) WHEN abs(CAST((min(CAST(kwh AS DOUBLE))) AS DOUBLE)) >= 1e17 THEN CAST((min(CAST(kwh AS DOUBLE))) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((min(CAST(kwh AS DOUBLE))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS min,
       (CASE WHEN (quantile_cont(CAST(kwh AS DOUBLE), 0.25)) IS NULL OR isnan(CAST((quantile_cont(CAST(kwh AS DOUBLE), 0.25)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(kwh AS DOUBLE), 0.25)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(kwh AS DOUBLE), 0.25)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(kwh AS DOUBLE), 0.25)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(kwh AS DOUBLE), 0.25)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(kwh AS DOUBLE), 0.25)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS p25,
       (CASE WHEN (quantile_cont(CAST(kwh AS DOUBLE), 0.5)) IS NULL OR isnan(CAST((quantile_cont(CAST(kwh AS DOUBLE), 0.5)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(kwh AS DOUBLE), 0.5)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(kwh AS DOUBLE), 0.5)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(kwh AS DOUBLE), 0.5)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(kwh AS DOUBLE), 0.5)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(kwh AS DOUBLE), 0.5)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS median,
       (CASE WHEN (quantile_cont(CAST(kwh AS DOUBLE), 0.75)) IS NULL OR isnan(CAST((quantile_cont(CAST(kwh AS DOUBLE), 0.75)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(kwh AS DOUBLE), 0.75)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(kwh AS DOUBLE), 0.75)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(kwh AS DOUBLE), 0.75)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(kwh AS DOUBLE), 0.75)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(kwh AS DOUBLE), 0.75)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS p75,
       (CASE WHEN (max(CAST(kwh AS DOUBLE))) IS NULL OR isnan(CAST((max(CAST(kwh AS DOUBLE))) AS DOUBLE)) OR isinf(CAST((max(CAST(kwh AS DOUBLE))) AS DOUBLE)) THEN CAST((max(CAST(kwh AS DOUBLE))) AS DOUBLE) WHEN abs(CAST((max(CAST(kwh AS DOUBLE))) AS DOUBLE)) >= 1e17 THEN CAST((max(CAST(kwh AS DOUBLE))) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((max(CAST(kwh AS DOUBLE))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS max
FROM m
UNION ALL
SELECT 'temperature_c' AS "column", count(temperature_c) AS count, count_if(temperature_c IS NULL) AS missing,
       (CASE WHEN (CASE WHEN isnan(CAST(avg(temperature_c) AS DOUBLE)) THEN NULL ELSE CAST(avg(temperature_c) AS DOUBLE) END) IS NULL OR isnan(CAST((CASE WHEN isnan(CAST(avg(temperature_c) AS DOUBLE)) THEN NULL ELSE CAST(avg(temperature_c) AS DOUBLE) END) AS DOUBLE)) OR isinf(CAST((CASE WHEN isnan(CAST(avg(temperature_c) AS DOUBLE)) THEN NULL ELSE CAST(avg(temperature_c) AS DOUBLE) END) AS DOUBLE)) THEN CAST((CASE WHEN isnan(CAST(avg(temperature_c) AS DOUBLE)) THEN NULL ELSE CAST(avg(temperature_c) AS DOUBLE) END) AS DOUBLE) WHEN abs(CAST((CASE WHEN isnan(CAST(avg(temperature_c) AS DOUBLE)) THEN NULL ELSE CAST(avg(temperature_c) AS DOUBLE) END) AS DOUBLE)) >= 1e17 THEN CAST((CASE WHEN isnan(CAST(avg(temperature_c) AS DOUBLE)) THEN NULL ELSE CAST(avg(temperature_c) AS DOUBLE) END) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CASE WHEN isnan(CAST(avg(temperature_c) AS DOUBLE)) THEN NULL ELSE CAST(avg(temperature_c) AS DOUBLE) END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS mean,
       (CASE WHEN (CASE WHEN isnan(stddev_samp(CAST(temperature_c AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(temperature_c) AS DOUBLE)) OR isnan(CAST(avg(temperature_c) AS DOUBLE)) THEN 0 ELSE CAST(avg(temperature_c) AS DOUBLE) END FROM m), 0))) THEN NULL ELSE stddev_samp(CAST(temperature_c AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(temperature_c) AS DOUBLE)) OR isnan(CAST(avg(temperature_c) AS DOUBLE)) THEN 0 ELSE CAST(avg(temperature_c) AS DOUBLE) END FROM m), 0)) END) IS NULL OR isnan(CAST((CASE WHEN isnan(stddev_samp(CAST(temperature_c AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(temperature_c) AS DOUBLE)) OR isnan(CAST(avg(temperature_c) AS DOUBLE)) THEN 0 ELSE CAST(avg(temperature_c) AS DOUBLE) END FROM m), 0))) THEN NULL ELSE stddev_samp(CAST(temperature_c AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(temperature_c) AS DOUBLE)) OR isnan(CAST(avg(temperature_c) AS DOUBLE)) THEN 0 ELSE CAST(avg(temperature_c) AS DOUBLE) END FROM m), 0)) END) AS DOUBLE)) OR isinf(CAST((CASE WHEN isnan(stddev_samp(CAST(temperature_c AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(temperature_c) AS DOUBLE)) OR isnan(CAST(avg(temperature_c) AS DOUBLE)) THEN 0 ELSE CAST(avg(temperature_c) AS DOUBLE) END FROM m), 0))) THEN NULL ELSE stddev_samp(CAST(temperature_c AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(temperature_c) AS DOUBLE)) OR isnan(CAST(avg(temperature_c) AS DOUBLE)) THEN 0 ELSE CAST(avg(temperature_c) AS DOUBLE) END FROM m), 0)) END) AS DOUBLE)) THEN CAST((CASE WHEN isnan(stddev_samp(CAST(temperature_c AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(temperature_c) AS DOUBLE)) OR isnan(CAST(avg(temperature_c) AS DOUBLE)) THEN 0 ELSE CAST(avg(temperature_c) AS DOUBLE) END FROM m), 0))) THEN NULL ELSE stddev_samp(CAST(temperature_c AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(temperature_c) AS DOUBLE)) OR isnan(CAST(avg(temperature_c) AS DOUBLE)) THEN 0 ELSE CAST(avg(temperature_c) AS DOUBLE) END FROM m), 0)) END) AS DOUBLE) WHEN abs(CAST((CASE WHEN isnan(stddev_samp(CAST(temperature_c AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(temperature_c) AS DOUBLE)) OR isnan(CAST(avg(temperature_c) AS DOUBLE)) THEN 0 ELSE CAST(avg(temperature_c) AS DOUBLE) END FROM m), 0))) THEN NULL ELSE stddev_samp(CAST(temperature_c AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(temperature_c) AS DOUBLE)) OR isnan(CAST(avg(temperature_c) AS DOUBLE)) THEN 0 ELSE CAST(avg(temperature_c) AS DOUBLE) END FROM m), 0)) END) AS DOUBLE)) >= 1e17 THEN CAST((CASE WHEN isnan(stddev_samp(CAST(temperature_c AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(temperature_c) AS DOUBLE)) OR isnan(CAST(avg(temperature_c) AS DOUBLE)) THEN 0 ELSE CAST(avg(temperature_c) AS DOUBLE) END FROM m), 0))) THEN NULL ELSE stddev_samp(CAST(temperature_c AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(temperature_c) AS DOUBLE)) OR isnan(CAST(avg(temperature_c) AS DOUBLE)) THEN 0 ELSE CAST(avg(temperature_c) AS DOUBLE) END FROM m), 0)) END) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CASE WHEN isnan(stddev_samp(CAST(temperature_c AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(temperature_c) AS DOUBLE)) OR isnan(CAST(avg(temperature_c) AS DOUBLE)) THEN 0 ELSE CAST(avg(temperature_c) AS DOUBLE) END FROM m), 0))) THEN NULL ELSE stddev_samp(CAST(temperature_c AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(temperature_c) AS DOUBLE)) OR isnan(CAST(avg(temperature_c) AS DOUBLE)) THEN 0 ELSE CAST(avg(temperature_c) AS DOUBLE) END FROM m), 0)) END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS std_dev,
       (CASE WHEN (min(CAST(temperature_c AS DOUBLE))) IS NULL OR isnan(CAST((min(CAST(temperature_c AS DOUBLE))) AS DOUBLE)) OR isinf(CAST((min(CAST(temperature_c AS DOUBLE))) AS DOUBLE)) THEN CAST((min(CAST(temperature_c AS DOUBLE))) AS DOUBLE) WHEN abs(CAST((min(CAST(temperature_c AS DOUBLE))) AS DOUBLE)) >= 1e17 THEN CAST((min(CAST(temperature_c AS DOUBLE))) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((min(CAST(temperature_c AS DOUBLE))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS min,
       (CASE WHEN (quantile_cont(CAST(temperature_c AS DOUBLE), 0.25)) IS NULL OR isnan(CAST((quantile_cont(CAST(temperature_c AS DOUBLE), 0.25)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(temperature_c AS DOUBLE), 0.25)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(temperature_c AS DOUBLE), 0.25)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(temperature_c AS DOUBLE), 0.25)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(temperature_c AS DOUBLE), 0.25)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(temperature_c AS DOUBLE), 0.25)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS p25,
       (CASE WHEN (quantile_cont(CAST(temperature_c AS DOUBLE), 0.5)) IS NULL OR isnan(CAST((quantile_cont(CAST(temperature_c AS DOUBLE), 0.5)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(temperature_c AS DOUBLE), 0.5)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(temperature_c AS DOUBLE), 0.5)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(temperature_c AS DOUBLE), 0.5)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(temperature_c AS DOUBLE), 0.5)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(temperature_c AS DOUBLE), 0.5)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS median,
       (CASE WHEN (quantile_cont(CAST(temperature_c AS DOUBLE), 0.75)) IS NULL OR isnan(CAST((quantile_cont(CAST(temperature_c AS DOUBLE), 0.75)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(temperature_c AS DOUBLE), 0.75)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(temperature_c AS DOUBLE), 0.75)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(temperature_c AS DOUBLE), 0.75)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(temperature_c AS DOUBLE), 0.75)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(temperature_c AS DOUBLE), 0.75)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS p75,
       (CASE WHEN (max(CAST(temperature_c AS DOUBLE))) IS NULL OR isnan(CAST((max(CAST(temperature_c AS DOUBLE))) AS DOUBLE)) OR isinf(CAST((max(CAST(temperature_c AS DOUBLE))) AS DOUBLE)) THEN CAST((max(CAST(temperature_c AS DOUBLE))) AS DOUBLE) WHEN abs(CAST((max(CAST(temperature_c AS DOUBLE))) AS DOUBLE)) >= 1e17 THEN CAST((max(CAST(temperature_c AS DOUBLE))) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((max(CAST(temperature_c AS DOUBLE))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS max
FROM m
