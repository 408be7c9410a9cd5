-- Count, gaps, mean, sample std, extremes and interpolated quartiles per numeric column of shipments.
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments)
SELECT 'file_id' AS "column", count(file_id) AS count, count_if(file_id IS NULL) AS missing,
       (CASE WHEN (CASE WHEN isnan(CAST(avg(file_id) AS DOUBLE)) THEN NULL ELSE CAST(avg(file_id) AS DOUBLE) END) IS NULL OR isnan(CAST((CASE WHEN isnan(CAST(avg(file_id) AS DOUBLE)) THEN NULL ELSE CAST(avg(file_id) AS DOUBLE) END) AS DOUBLE)) OR isinf(CAST((CASE WHEN isnan(CAST(avg(file_id) AS DOUBLE)) THEN NULL ELSE CAST(avg(file_id) AS DOUBLE) END) AS DOUBLE)) THEN CAST((CASE WHEN isnan(CAST(avg(file_id) AS DOUBLE)) THEN NULL ELSE CAST(avg(file_id) AS DOUBLE) END) AS DOUBLE) WHEN abs(CAST((CASE WHEN isnan(CAST(avg(file_id) AS DOUBLE)) THEN NULL ELSE CAST(avg(file_id) AS DOUBLE) END) AS DOUBLE)) >= 1e17 THEN CAST((CASE WHEN isnan(CAST(avg(file_id) AS DOUBLE)) THEN NULL ELSE CAST(avg(file_id) AS DOUBLE) END) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CASE WHEN isnan(CAST(avg(file_id) AS DOUBLE)) THEN NULL ELSE CAST(avg(file_id) AS DOUBLE) END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS mean,
       (CASE WHEN (CASE WHEN isnan(stddev_samp(CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(file_id) AS DOUBLE)) OR isnan(CAST(avg(file_id) AS DOUBLE)) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(file_id) AS DOUBLE)) OR isnan(CAST(avg(file_id) AS DOUBLE)) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0)) END) IS NULL OR isnan(CAST((CASE WHEN isnan(stddev_samp(CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(file_id) AS DOUBLE)) OR isnan(CAST(avg(file_id) AS DOUBLE)) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(file_id) AS DOUBLE)) OR isnan(CAST(avg(file_id) AS DOUBLE)) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE)) OR isinf(CAST((CASE WHEN isnan(stddev_samp(CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(file_id) AS DOUBLE)) OR isnan(CAST(avg(file_id) AS DOUBLE)) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(file_id) AS DOUBLE)) OR isnan(CAST(avg(file_id) AS DOUBLE)) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE)) THEN CAST((CASE WHEN isnan(stddev_samp(CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(file_id) AS DOUBLE)) OR isnan(CAST(avg(file_id) AS DOUBLE)) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(file_id) AS DOUBLE)) OR isnan(CAST(avg(file_id) AS DOUBLE)) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE) WHEN abs(CAST((CASE WHEN isnan(stddev_samp(CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(file_id) AS DOUBLE)) OR isnan(CAST(avg(file_id) AS DOUBLE)) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(file_id) AS DOUBLE)) OR isnan(CAST(avg(file_id) AS DOUBLE)) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE)) >= 1e17 THEN CAST((CASE WHEN isnan(stddev_samp(CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(file_id) AS DOUBLE)) OR isnan(CAST(avg(file_id) AS DOUBLE)) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(file_id) AS DOUBLE)) OR isnan(CAST(avg(file_id) AS DOUBLE)) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CASE WHEN isnan(stddev_samp(CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(file_id) AS DOUBLE)) OR isnan(CAST(avg(file_id) AS DOUBLE)) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(file_id AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(file_id) AS DOUBLE)) OR isnan(CAST(avg(file_id) AS DOUBLE)) THEN 0 ELSE CAST(avg(file_id) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS std_dev,
       (CASE WHEN (min(CAST(file_id AS DOUBLE))) IS NULL OR isnan(CAST((min(CAST(file_id AS DOUBLE))) AS DOUBLE)) OR isinf(CAST((min(CAST(file_id AS DOUBLE))) AS DOUBLE)) THEN CAST((min(CAST(file_id AS DOUBLE))) AS DOUBLE) WHEN abs(CAST((min(CAST(file_id AS DOUBLE))) AS DOUBLE)) >= 1e17 THEN CAST((min(CAST(file_id AS DOUBLE))) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((min(CAST(file_id AS DOUBLE))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS min,
       (CASE WHEN (quantile_cont(CAST(file_id AS DOUBLE), 0.25)) IS NULL OR isnan(CAST((quantile_cont(CAST(file_id AS DOUBLE), 0.25)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(file_id AS DOUBLE), 0.25)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(file_id AS DOUBLE), 0.25)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(file_id AS DOUBLE), 0.25)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(file_id AS DOUBLE), 0.25)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(file_id AS DOUBLE), 0.25)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS p25,
       (CASE WHEN (quantile_cont(CAST(file_id AS DOUBLE), 0.5)) IS NULL OR isnan(CAST((quantile_cont(CAST(file_id AS DOUBLE), 0.5)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(file_id AS DOUBLE), 0.5)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(file_id AS DOUBLE), 0.5)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(file_id AS DOUBLE), 0.5)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(file_id AS DOUBLE), 0.5)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(file_id AS DOUBLE), 0.5)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS median,
       (CASE WHEN (quantile_cont(CAST(file_id AS DOUBLE), 0.75)) IS NULL OR isnan(CAST((quantile_cont(CAST(file_id AS DOUBLE), 0.75)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(file_id AS DOUBLE), 0.75)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(file_id AS DOUBLE), 0.75)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(file_id AS DOUBLE), 0.75)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(file_id AS DOUBLE), 0.75)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(file_id AS DOUBLE), 0.75)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS p75,
       (CASE WHEN (max(CAST(file_id AS DOUBLE))) IS NULL OR isnan(CAST((max(CAST(file_id AS DOUBLE))) AS DOUBLE)) OR isinf(CAST((max(CAST(file_id AS DOUBLE))) AS DOUBLE)) THEN CAST((max(CAST(file_id AS DOUBLE))) AS DOUBLE) WHEN abs(CAST((max(CAST(file_id AS DOUBLE))) AS DOUBLE)) >= 1e17 THEN CAST((max(CAST(file_id AS DOUBLE))) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((max(CAST(file_id AS DOUBLE))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS max
FROM s
UNION ALL
SELECT 'weight_kg' AS "column", count(weight_kg) AS count, count_if(weight_kg IS NULL) AS missing,
       (CASE WHEN (CASE WHEN isnan(CAST(avg(weight_kg) AS DOUBLE)) THEN NULL ELSE CAST(avg(weight_kg) AS DOUBLE) END) IS NULL OR isnan(CAST((CASE WHEN isnan(CAST(avg(weight_kg) AS DOUBLE)) THEN NULL ELSE CAST(avg(weight_kg) AS DOUBLE) END) AS DOUBLE)) OR isinf(CAST((CASE WHEN isnan(CAST(avg(weight_kg) AS DOUBLE)) THEN NULL ELSE CAST(avg(weight_kg) AS DOUBLE) END) AS DOUBLE)) THEN CAST((CASE WHEN isnan(CAST(avg(weight_kg) AS DOUBLE)) THEN NULL ELSE CAST(avg(weight_kg) AS DOUBLE) END) AS DOUBLE) WHEN abs(CAST((CASE WHEN isnan(CAST(avg(weight_kg) AS DOUBLE)) THEN NULL ELSE CAST(avg(weight_kg) AS DOUBLE) END) AS DOUBLE)) >= 1e17 THEN CAST((CASE WHEN isnan(CAST(avg(weight_kg) AS DOUBLE)) THEN NULL ELSE CAST(avg(weight_kg) AS DOUBLE) END) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CASE WHEN isnan(CAST(avg(weight_kg) AS DOUBLE)) THEN NULL ELSE CAST(avg(weight_kg) AS DOUBLE) END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS mean,
       (CASE WHEN (CASE WHEN isnan(stddev_samp(CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(weight_kg) AS DOUBLE)) OR isnan(CAST(avg(weight_kg) AS DOUBLE)) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(weight_kg) AS DOUBLE)) OR isnan(CAST(avg(weight_kg) AS DOUBLE)) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0)) END) IS NULL OR isnan(CAST((CASE WHEN isnan(stddev_samp(CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(weight_kg) AS DOUBLE)) OR isnan(CAST(avg(weight_kg) AS DOUBLE)) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(weight_kg) AS DOUBLE)) OR isnan(CAST(avg(weight_kg) AS DOUBLE)) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE)) OR isinf(CAST((CASE WHEN isnan(stddev_samp(CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(weight_kg) AS DOUBLE)) OR isnan(CAST(avg(weight_kg) AS DOUBLE)) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(weight_kg) AS DOUBLE)) OR isnan(CAST(avg(weight_kg) AS DOUBLE)) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE)) THEN CAST((CASE WHEN isnan(stddev_samp(CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(weight_kg) AS DOUBLE)) OR isnan(CAST(avg(weight_kg) AS DOUBLE)) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(weight_kg) AS DOUBLE)) OR isnan(CAST(avg(weight_kg) AS DOUBLE)) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE) WHEN abs(CAST((CASE WHEN isnan(stddev_samp(CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(weight_kg) AS DOUBLE)) OR isnan(CAST(avg(weight_kg) AS DOUBLE)) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(weight_kg) AS DOUBLE)) OR isnan(CAST(avg(weight_kg) AS DOUBLE)) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE)) >= 1e17 THEN CAST((CASE WHEN isnan(stddev_samp(CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(weight_kg) AS DOUBLE)) OR isnan(CAST(avg(weight_kg) AS DOUBLE)) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(weight_kg) AS DOUBLE)) OR isnan(CAST(avg(weight_kg) AS DOUBLE)) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CASE WHEN isnan(stddev_samp(CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(weight_kg) AS DOUBLE)) OR isnan(CAST(avg(weight_kg) AS DOUBLE)) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(weight_kg AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(weight_kg) AS DOUBLE)) OR isnan(CAST(avg(weight_kg) AS DOUBLE)) THEN 0 ELSE CAST(avg(weight_kg) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS std_dev,
       (CASE WHEN (min(CAST(weight_kg AS DOUBLE))) IS NULL OR isnan(CAST((min(CAST(weight_kg AS DOUBLE))) AS DOUBLE)) OR isinf(CAST((min(CAST(weight_kg AS DOUBLE))) AS DOUBLE)) THEN CAST((min(CAST(weight_kg AS DOUBLE))) AS DOUBLE) WHEN abs(CAST((min(CAST(weight_kg AS DOUBLE))) AS DOUBLE)) >= 1e17 THEN CAST((min(CAST(weight_kg AS DOUBLE))) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((min(CAST(weight_kg AS DOUBLE))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS min,
       (CASE WHEN (quantile_cont(CAST(weight_kg AS DOUBLE), 0.25)) IS NULL OR isnan(CAST((quantile_cont(CAST(weight_kg AS DOUBLE), 0.25)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(weight_kg AS DOUBLE), 0.25)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(weight_kg AS DOUBLE), 0.25)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(weight_kg AS DOUBLE), 0.25)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(weight_kg AS DOUBLE), 0.25)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(weight_kg AS DOUBLE), 0.25)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS p25,
       (CASE WHEN (quantile_cont(CAST(weight_kg AS DOUBLE), 0.5)) IS NULL OR isnan(CAST((quantile_cont(CAST(weight_kg AS DOUBLE), 0.5)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(weight_kg AS DOUBLE), 0.5)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(weight_kg AS DOUBLE), 0.5)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(weight_kg AS DOUBLE), 0.5)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(weight_kg AS DOUBLE), 0.5)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(weight_kg AS DOUBLE), 0.5)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS median,
       (CASE WHEN (quantile_cont(CAST(weight_kg AS DOUBLE), 0.75)) IS NULL OR isnan(CAST((quantile_cont(CAST(weight_kg AS DOUBLE), 0.75)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(weight_kg AS DOUBLE), 0.75)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(weight_kg AS DOUBLE), 0.75)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(weight_kg AS DOUBLE), 0.75)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(weight_kg AS DOUBLE), 0.75)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(weight_kg AS DOUBLE), 0.75)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS p75,
       (CASE WHEN (max(CAST(weight_kg AS DOUBLE))) IS NULL OR isnan(CAST((max(CAST(weight_kg AS DOUBLE))) AS DOUBLE)) OR isinf(CAST((max(CAST(weight_kg AS DOUBLE))) AS DOUBLE)) THEN CAST((max(CAST(weight_kg AS DOUBLE))) AS DOUBLE) WHEN abs(CAST((max(CAST(weight_kg AS DOUBLE))) AS DOUBLE)) >= 1e17 THEN CAST((max(CAST(weight_kg AS DOUBLE))) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((max(CAST(weight_kg AS DOUBLE))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS max
FROM s
UNION ALL
SELECT 'distance_km' AS "column", count(distance_km) AS count, count_if(distance_km IS NULL) AS missing,
       (CASE WHEN (CASE WHEN isnan(CAST(avg(distance_km) AS DOUBLE)) THEN NULL ELSE CAST(avg(distance_km) AS DOUBLE) END) IS NULL OR isnan(CAST((CASE WHEN isnan(CAST(avg(distance_km) AS DOUBLE)) THEN NULL ELSE CAST(avg(distance_km) AS DOUBLE) END) AS DOUBLE)) OR isinf(CAST((CASE WHEN isnan(CAST(avg(distance_km) AS DOUBLE)) THEN NULL ELSE CAST(avg(distance_km) AS DOUBLE) END) AS DOUBLE)) THEN CAST((CASE WHEN isnan(CAST(avg(distance_km) AS DOUBLE)) THEN NULL ELSE CAST(avg(distance_km) AS DOUBLE) END) AS DOUBLE) WHEN abs(CAST((CASE WHEN isnan(CAST(avg(distance_km) AS DOUBLE)) THEN NULL ELSE CAST(avg(distance_km) AS DOUBLE) END) AS DOUBLE)) >= 1e17 THEN CAST((CASE WHEN isnan(CAST(avg(distance_km) AS DOUBLE)) THEN NULL ELSE CAST(avg(distance_km) AS DOUBLE) END) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CASE WHEN isnan(CAST(avg(distance_km) AS DOUBLE)) THEN NULL ELSE CAST(avg(distance_km) AS DOUBLE) END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS mean,
       (CASE WHEN (CASE WHEN isnan(stddev_samp(CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(distance_km) AS DOUBLE)) OR isnan(CAST(avg(distance_km) AS DOUBLE)) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(distance_km) AS DOUBLE)) OR isnan(CAST(avg(distance_km) AS DOUBLE)) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0)) END) IS NULL OR isnan(CAST((CASE WHEN isnan(stddev_samp(CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(distance_km) AS DOUBLE)) OR isnan(CAST(avg(distance_km) AS DOUBLE)) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(distance_km) AS DOUBLE)) OR isnan(CAST(avg(distance_km) AS DOUBLE)) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE)) OR isinf(CAST((CASE WHEN isnan(stddev_samp(CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(distance_km) AS DOUBLE)) OR isnan(CAST(avg(distance_km) AS DOUBLE)) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(distance_km) AS DOUBLE)) OR isnan(CAST(avg(distance_km) AS DOUBLE)) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE)) THEN CAST((CASE WHEN isnan(stddev_samp(CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(distance_km) AS DOUBLE)) OR isnan(CAST(avg(distance_km) AS DOUBLE)) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(distance_km) AS DOUBLE)) OR isnan(CAST(avg(distance_km) AS DOUBLE)) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE) WHEN abs(CAST((CASE WHEN isnan(stddev_samp(CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(distance_km) AS DOUBLE)) OR isnan(CAST(avg(distance_km) AS DOUBLE)) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(distance_km) AS DOUBLE)) OR isnan(CAST(avg(distance_km) AS DOUBLE)) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE)) >= 1e17 THEN CAST((CASE WHEN isnan(stddev_samp(CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(distance_km) AS DOUBLE)) OR isnan(CAST(avg(distance_km) AS DOUBLE)) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(distance_km) AS DOUBLE)) OR isnan(CAST(avg(distance_km) AS DOUBLE)) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CASE WHEN isnan(stddev_samp(CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(distance_km) AS DOUBLE)) OR isnan(CAST(avg(distance_km) AS DOUBLE)) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(distance_km AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(distance_km) AS DOUBLE)) OR isnan(CAST(avg(distance_km) AS DOUBLE)) THEN 0 ELSE CAST(avg(distance_km) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS std_dev,
       (CASE WHEN (min(CAST(distance_km AS DOUBLE))) IS NULL OR isnan(CAST((min(CAST(distance_km AS DOUBLE))) AS DOUBLE)) OR isinf(CAST((min(CAST(distance_km AS DOUBLE))) AS DOUBLE)) THEN CAST((min(CAST(distance_km AS DOUBLE))) AS DOUBLE) WHEN abs(CAST((min(CAST(distance_km AS DOUBLE))) AS DOUBLE)) >= 1e17 THEN CAST((min(CAST(distance_km AS DOUBLE))) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((min(CAST(distance_km AS DOUBLE))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS min,
       (CASE WHEN (quantile_cont(CAST(distance_km AS DOUBLE), 0.25)) IS NULL OR isnan(CAST((quantile_cont(CAST(distance_km AS DOUBLE), 0.25)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(distance_km AS DOUBLE), 0.25)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(distance_km AS DOUBLE), 0.25)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(distance_km AS DOUBLE), 0.25)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(distance_km AS DOUBLE), 0.25)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(distance_km AS DOUBLE), 0.25)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS p25,
       (CASE WHEN (quantile_cont(CAST(distance_km AS DOUBLE), 0.5)) IS NULL OR isnan(CAST((quantile_cont(CAST(distance_km AS DOUBLE), 0.5)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(distance_km AS DOUBLE), 0.5)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(distance_km AS DOUBLE), 0.5)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(distance_km AS DOUBLE), 0.5)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(distance_km AS DOUBLE), 0.5)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(distance_km AS DOUBLE), 0.5)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS median,
       (CASE WHEN (quantile_cont(CAST(distance_km AS DOUBLE), 0.75)) IS NULL OR isnan(CAST((quantile_cont(CAST(distance_km AS DOUBLE), 0.75)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(distance_km AS DOUBLE), 0.75)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(distance_km AS DOUBLE), 0.75)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(distance_km AS DOUBLE), 0.75)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(distance_km AS DOUBLE), 0.75)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(distance_km AS DOUBLE), 0.75)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS p75,
       (CASE WHEN (max(CAST(distance_km AS DOUBLE))) IS NULL OR isnan(CAST((max(CAST(distance_km AS DOUBLE))) AS DOUBLE)) OR isinf(CAST((max(CAST(distance_km AS DOUBLE))) AS DOUBLE)) THEN CAST((max(CAST(distance_km AS DOUBLE))) AS DOUBLE) WHEN abs(CAST((max(CAST(distance_km AS DOUBLE))) AS DOUBLE)) >= 1e17 THEN CAST((max(CAST(distance_km AS DOUBLE))) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((max(CAST(distance_km AS DOUBLE))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS max
FROM s
UNION ALL
SELECT 'cost' AS "column", count(cost) AS count, count_if(cost IS NULL) AS missing,
       (CASE WHEN (CASE WHEN isnan(CAST(avg(cost) AS DOUBLE)) THEN NULL ELSE CAST(avg(cost) AS DOUBLE) END) IS NULL OR isnan(CAST((CASE WHEN isnan(CAST(avg(cost) AS DOUBLE)) THEN NULL ELSE CAST(avg(cost) AS DOUBLE) END) AS DOUBLE)) OR isinf(CAST((CASE WHEN isnan(CAST(avg(cost) AS DOUBLE)) THEN NULL ELSE CAST(avg(cost) AS DOUBLE) END) AS DOUBLE)) THEN CAST((CASE WHEN isnan(CAST(avg(cost) AS DOUBLE)) THEN NULL ELSE CAST(avg(cost) AS DOUBLE) END) AS DOUBLE) WHEN abs(CAST((CASE WHEN isnan(CAST(avg(cost) AS DOUBLE)) THEN NULL ELSE CAST(avg(cost) AS DOUBLE) END) AS DOUBLE)) >= 1e17 THEN CAST((CASE WHEN isnan(CAST(avg(cost) AS DOUBLE)) THEN NULL ELSE CAST(avg(cost) AS DOUBLE) END) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CASE WHEN isnan(CAST(avg(cost) AS DOUBLE)) THEN NULL ELSE CAST(avg(cost) AS DOUBLE) END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS mean,
       (CASE WHEN (CASE WHEN isnan(stddev_samp(CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(cost) AS DOUBLE)) OR isnan(CAST(avg(cost) AS DOUBLE)) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(cost) AS DOUBLE)) OR isnan(CAST(avg(cost) AS DOUBLE)) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0)) END) IS NULL OR isnan(CAST((CASE WHEN isnan(stddev_samp(CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(cost) AS DOUBLE)) OR isnan(CAST(avg(cost) AS DOUBLE)) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(cost) AS DOUBLE)) OR isnan(CAST(avg(cost) AS DOUBLE)) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE)) OR isinf(CAST((CASE WHEN isnan(stddev_samp(CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(cost) AS DOUBLE)) OR isnan(CAST(avg(cost) AS DOUBLE)) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(cost) AS DOUBLE)) OR isnan(CAST(avg(cost) AS DOUBLE)) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE)) THEN CAST((CASE WHEN isnan(stddev_samp(CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(cost) AS DOUBLE)) OR isnan(CAST(avg(cost) AS DOUBLE)) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(cost) AS DOUBLE)) OR isnan(CAST(avg(cost) AS DOUBLE)) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE) WHEN abs(CAST((CASE WHEN isnan(stddev_samp(CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(cost) AS DOUBLE)) OR isnan(CAST(avg(cost) AS DOUBLE)) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(cost) AS DOUBLE)) OR isnan(CAST(avg(cost) AS DOUBLE)) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE)) >= 1e17 THEN CAST((CASE WHEN isnan(stddev_samp(CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(cost) AS DOUBLE)) OR isnan(CAST(avg(cost) AS DOUBLE)) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(cost) AS DOUBLE)) OR isnan(CAST(avg(cost) AS DOUBLE)) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CASE WHEN isnan(stddev_samp(CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(cost) AS DOUBLE)) OR isnan(CAST(avg(cost) AS DOUBLE)) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(cost AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(cost) AS DOUBLE)) OR isnan(CAST(avg(cost) AS DOUBLE)) THEN 0 ELSE CAST(avg(cost) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS std_dev,
       (CASE WHEN (min(CAST(cost AS DOUBLE))) IS NULL OR isnan(CAST((min(CAST(cost AS DOUBLE))) AS DOUBLE)) OR isinf(CAST((min(CAST(cost AS DOUBLE))) AS DOUBLE)) THEN CAST((min(CAST(cost AS DOUBLE))) AS DOUBLE) WHEN abs(CAST((min(CAST(cost AS DOUBLE))) AS DOUBLE)) >= 1e17 THEN CAST((min(CAST(cost AS DOUBLE))) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((min(CAST(cost AS DOUBLE))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS min,
       (CASE WHEN (quantile_cont(CAST(cost AS DOUBLE), 0.25)) IS NULL OR isnan(CAST((quantile_cont(CAST(cost AS DOUBLE), 0.25)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(cost AS DOUBLE), 0.25)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(cost AS DOUBLE), 0.25)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(cost AS DOUBLE), 0.25)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(cost AS DOUBLE), 0.25)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(cost AS DOUBLE), 0.25)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS p25,
       (CASE WHEN (quantile_cont(CAST(cost AS DOUBLE), 0.5)) IS NULL OR isnan(CAST((quantile_cont(CAST(cost AS DOUBLE), 0.5)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(cost AS DOUBLE), 0.5)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(cost AS DOUBLE), 0.5)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(cost AS DOUBLE), 0.5)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(cost AS DOUBLE), 0.5)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(cost AS DOUBLE), 0.5)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS median,
       (CASE WHEN (quantile_cont(CAST(cost AS DOUBLE), 0.75)) IS NULL OR isnan(CAST((quantile_cont(CAST(cost AS DOUBLE), 0.75)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(cost AS DOUBLE), 0.75)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(cost AS DOUBLE), 0.75)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(cost AS DOUBLE), 0.75)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(cost AS DOUBLE), 0.75)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(cost AS DOUBLE), 0.75)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS p75,
       (CASE WHEN (max(CAST(cost AS DOUBLE))) IS NULL OR isnan(CAST((max(CAST(cost AS DOUBLE))) AS DOUBLE)) OR isinf(CAST((max(CAST(cost AS DOUBLE))) AS DOUBLE)) THEN CAST((max(CAST(cost AS DOUBLE))) AS DOUBLE) WHEN abs(CAST((max(CAST(cost AS DOUBLE))) AS DOUBLE)) >= 1e17 THEN CAST((max(CAST(cost AS DOUBLE))) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((max(CAST(cost AS DOUBLE))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS max
FROM s
UNION ALL
SELECT 'items' AS "column", count(items) AS count, count_if(items IS NULL) AS missing,
       (CASE WHEN (CASE WHEN isnan(CAST(avg(items) AS DOUBLE)) THEN NULL ELSE CAST(avg(items) AS DOUBLE) END) IS NULL OR isnan(CAST((CASE WHEN isnan(CAST(avg(items) AS DOUBLE)) THEN NULL ELSE CAST(avg(items) AS DOUBLE) END) AS DOUBLE)) OR isinf(CAST((CASE WHEN isnan(CAST(avg(items) AS DOUBLE)) THEN NULL ELSE CAST(avg(items) AS DOUBLE) END) AS DOUBLE)) THEN CAST((CASE WHEN isnan(CAST(avg(items) AS DOUBLE)) THEN NULL ELSE CAST(avg(items) AS DOUBLE) END) AS DOUBLE) WHEN abs(CAST((CASE WHEN isnan(CAST(avg(items) AS DOUBLE)) THEN NULL ELSE CAST(avg(items) AS DOUBLE) END) AS DOUBLE)) >= 1e17 THEN CAST((CASE WHEN isnan(CAST(avg(items) AS DOUBLE)) THEN NULL ELSE CAST(avg(items) AS DOUBLE) END) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CASE WHEN isnan(CAST(avg(items) AS DOUBLE)) THEN NULL ELSE CAST(avg(items) AS DOUBLE) END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS mean,
       (CASE WHEN (CASE WHEN isnan(stddev_samp(CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(items) AS DOUBLE)) OR isnan(CAST(avg(items) AS DOUBLE)) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(items) AS DOUBLE)) OR isnan(CAST(avg(items) AS DOUBLE)) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0)) END) IS NULL OR isnan(CAST((CASE WHEN isnan(stddev_samp(CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(items) AS DOUBLE)) OR isnan(CAST(avg(items) AS DOUBLE)) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(items) AS DOUBLE)) OR isnan(CAST(avg(items) AS DOUBLE)) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE)) OR isinf(CAST((CASE WHEN isnan(stddev_samp(CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(items) AS DOUBLE)) OR isnan(CAST(avg(items) AS DOUBLE)) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(items) AS DOUBLE)) OR isnan(CAST(avg(items) AS DOUBLE)) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE)) THEN CAST((CASE WHEN isnan(stddev_samp(CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(items) AS DOUBLE)) OR isnan(CAST(avg(items) AS DOUBLE)) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(items) AS DOUBLE)) OR isnan(CAST(avg(items) AS DOUBLE)) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE) WHEN abs(CAST((CASE WHEN isnan(stddev_samp(CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(items) AS DOUBLE)) OR isnan(CAST(avg(items) AS DOUBLE)) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(items) AS DOUBLE)) OR isnan(CAST(avg(items) AS DOUBLE)) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE)) >= 1e17 THEN CAST((CASE WHEN isnan(stddev_samp(CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(items) AS DOUBLE)) OR isnan(CAST(avg(items) AS DOUBLE)) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(items) AS DOUBLE)) OR isnan(CAST(avg(items) AS DOUBLE)) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CASE WHEN isnan(stddev_samp(CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(items) AS DOUBLE)) OR isnan(CAST(avg(items) AS DOUBLE)) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(items AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(items) AS DOUBLE)) OR isnan(CAST(avg(items) AS DOUBLE)) THEN 0 ELSE CAST(avg(items) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS std_dev,
       (CASE WHEN (min(CAST(items AS DOUBLE))) IS NULL OR isnan(CAST((min(CAST(items AS DOUBLE))) AS DOUBLE)) OR isinf(CAST((min(CAST(items AS DOUBLE))) AS DOUBLE)) THEN CAST((min(CAST(items AS DOUBLE))) AS DOUBLE) WHEN abs(CAST((min(CAST(items AS DOUBLE))) AS DOUBLE)) >= 1e17 THEN CAST((min(CAST(items AS DOUBLE))) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((min(CAST(items AS DOUBLE))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS min,
       (CASE WHEN (quantile_cont(CAST(items AS DOUBLE), 0.25)) IS NULL OR isnan(CAST((quantile_cont(CAST(items AS DOUBLE), 0.25)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(items AS DOUBLE), 0.25)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(items AS DOUBLE), 0.25)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(items AS DOUBLE), 0.25)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(items AS DOUBLE), 0.25)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(items AS DOUBLE), 0.25)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS p25,
       (CASE WHEN (quantile_cont(CAST(items AS DOUBLE), 0.5)) IS NULL OR isnan(CAST((quantile_cont(CAST(items AS DOUBLE), 0.5)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(items AS DOUBLE), 0.5)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(items AS DOUBLE), 0.5)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(items AS DOUBLE), 0.5)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(items AS DOUBLE), 0.5)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(items AS DOUBLE), 0.5)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS median,
       (CASE WHEN (quantile_cont(CAST(items AS DOUBLE), 0.75)) IS NULL OR isnan(CAST((quantile_cont(CAST(items AS DOUBLE), 0.75)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(items AS DOUBLE), 0.75)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(items AS DOUBLE), 0.75)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(items AS DOUBLE), 0.75)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(items AS DOUBLE), 0.75)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(items AS DOUBLE), 0.75)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS p75,
       (CASE WHEN (max(CAST(items AS DOUBLE))) IS NULL OR isnan(CAST((max(CAST(items AS DOUBLE))) AS DOUBLE)) OR isinf(CAST((max(CAST(items AS DOUBLE))) AS DOUBLE)) THEN CAST((max(CAST(items AS DOUBLE))) AS DOUBLE) WHEN abs(CAST((max(CAST(items AS DOUBLE))) AS DOUBLE)) >= 1e17 THEN CAST((max(CAST(items AS DOUBLE))) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((max(CAST(items AS DOUBLE))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS max
FROM s
UNION ALL
SELECT 'pallets' AS "column", count(pallets) AS count, count_if(pallets IS NULL) AS missing,
       (CASE WHEN (CASE WHEN isnan(CAST(avg(pallets) AS DOUBLE)) THEN NULL ELSE CAST(avg(pallets) AS DOUBLE) END) IS NULL OR isnan(CAST((CASE WHEN isnan(CAST(avg(pallets) AS DOUBLE)) THEN NULL ELSE CAST(avg(pallets) AS DOUBLE) END) AS DOUBLE)) OR isinf(CAST((CASE WHEN isnan(CAST(avg(pallets) AS DOUBLE)) THEN NULL ELSE CAST(avg(pallets) AS DOUBLE) END) AS DOUBLE)) THEN CAST((CASE WHEN isnan(CAST(avg(pallets) AS DOUBLE)) THEN NULL ELSE CAST(avg(pallets) AS DOUBLE) END) AS DOUBLE) WHEN abs(CAST((CASE WHEN isnan(CAST(avg(pallets) AS DOUBLE)) THEN NULL ELSE CAST(avg(pallets) AS DOUBLE) END) AS DOUBLE)) >= 1e17 THEN CAST((CASE WHEN isnan(CAST(avg(pallets) AS DOUBLE)) THEN NULL ELSE CAST(avg(pallets) AS DOUBLE) END) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CASE WHEN isnan(CAST(avg(pallets) AS DOUBLE)) THEN NULL ELSE CAST(avg(pallets) AS DOUBLE) END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS mean,
       (CASE WHEN (CASE WHEN isnan(stddev_samp(CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(pallets) AS DOUBLE)) OR isnan(CAST(avg(pallets) AS DOUBLE)) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(pallets) AS DOUBLE)) OR isnan(CAST(avg(pallets) AS DOUBLE)) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0)) END) IS NULL OR isnan(CAST((CASE WHEN isnan(stddev_samp(CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(pallets) AS DOUBLE)) OR isnan(CAST(avg(pallets) AS DOUBLE)) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(pallets) AS DOUBLE)) OR isnan(CAST(avg(pallets) AS DOUBLE)) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE)) OR isinf(CAST((CASE WHEN isnan(stddev_samp(CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(pallets) AS DOUBLE)) OR isnan(CAST(avg(pallets) AS DOUBLE)) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(pallets) AS DOUBLE)) OR isnan(CAST(avg(pallets) AS DOUBLE)) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE)) THEN CAST((CASE WHEN isnan(stddev_samp(CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(pallets) AS DOUBLE)) OR isnan(CAST(avg(pallets) AS DOUBLE)) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(pallets) AS DOUBLE)) OR isnan(CAST(avg(pallets) AS DOUBLE)) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE) WHEN abs(CAST((CASE WHEN isnan(stddev_samp(CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(pallets) AS DOUBLE)) OR isnan(CAST(avg(pallets) AS DOUBLE)) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(pallets) AS DOUBLE)) OR isnan(CAST(avg(pallets) AS DOUBLE)) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE)) >= 1e17 THEN CAST((CASE WHEN isnan(stddev_samp(CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(pallets) AS DOUBLE)) OR isnan(CAST(avg(pallets) AS DOUBLE)) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(pallets) AS DOUBLE)) OR isnan(CAST(avg(pallets) AS DOUBLE)) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CASE WHEN isnan(stddev_samp(CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(pallets) AS DOUBLE)) OR isnan(CAST(avg(pallets) AS DOUBLE)) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(pallets AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(pallets) AS DOUBLE)) OR isnan(CAST(avg(pallets) AS DOUBLE)) THEN 0 ELSE CAST(avg(pallets) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS std_dev,
       (CASE WHEN (min(CAST(pallets AS DOUBLE))) IS NULL OR isnan(CAST((min(CAST(pallets AS DOUBLE))) AS DOUBLE)) OR isinf(CAST((min(CAST(pallets AS DOUBLE))) AS DOUBLE)) THEN CAST((min(CAST(pallets AS DOUBLE))) AS DOUBLE) WHEN abs(CAST((min(CAST(pallets AS DOUBLE))) AS DOUBLE)) >= 1e17 THEN CAST((min(CAST(pallets AS DOUBLE))) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((min(CAST(pallets AS DOUBLE))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS min,
       (CASE WHEN (quantile_cont(CAST(pallets AS DOUBLE), 0.25)) IS NULL OR isnan(CAST((quantile_cont(CAST(pallets AS DOUBLE), 0.25)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(pallets AS DOUBLE), 0.25)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(pallets AS DOUBLE), 0.25)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(pallets AS DOUBLE), 0.25)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(pallets AS DOUBLE), 0.25)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(pallets AS DOUBLE), 0.25)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS p25,
       (CASE WHEN (quantile_cont(CAST(pallets AS DOUBLE), 0.5)) IS NULL OR isnan(CAST((quantile_cont(CAST(pallets AS DOUBLE), 0.5)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(pallets AS DOUBLE), 0.5)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(pallets AS DOUBLE), 0.5)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(pallets AS DOUBLE), 0.5)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(pallets AS DOUBLE), 0.5)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(pallets AS DOUBLE), 0.5)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS median,
       (CASE WHEN (quantile_cont(CAST(pallets AS DOUBLE), 0.75)) IS NULL OR isnan(CAST((quantile_cont(CAST(pallets AS DOUBLE), 0.75)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(pallets AS DOUBLE), 0.75)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(pallets AS DOUBLE), 0.75)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(pallets AS DOUBLE), 0.75)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(pallets AS DOUBLE), 0.75)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(pallets AS DOUBLE), 0.75)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS p75,
       (CASE WHEN (max(CAST(pallets AS DOUBLE))) IS NULL OR isnan(CAST((max(CAST(pallets AS DOUBLE))) AS DOUBLE)) OR isinf(CAST((max(CAST(pallets AS DOUBLE))) AS DOUBLE)) THEN CAST((max(CAST(pallets AS DOUBLE))) AS DOUBLE) WHEN abs(CAST((max(CAST(pallets AS DOUBLE))) AS DOUBLE)) >= 1e17 THEN CAST((max(CAST(pallets AS DOUBLE))) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((max(CAST(pallets AS DOUBLE))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS max
FROM s
UNION ALL
SELECT 'delivery_days' AS "column", count(delivery_days) AS count, count_if(delivery_days IS NULL) AS missing,
       (CASE WHEN (CASE WHEN isnan(CAST(avg(delivery_days) AS DOUBLE)) THEN NULL ELSE CAST(avg(delivery_days) AS DOUBLE) END) IS NULL OR isnan(CAST((CASE WHEN isnan(CAST(avg(delivery_days) AS DOUBLE)) THEN NULL ELSE CAST(avg(delivery_days) AS DOUBLE) END) AS DOUBLE)) OR isinf(CAST((CASE WHEN isnan(CAST(avg(delivery_days) AS DOUBLE)) THEN NULL ELSE CAST(avg(delivery_days) AS DOUBLE) END) AS DOUBLE)) THEN CAST((CASE WHEN isnan(CAST(avg(delivery_days) AS DOUBLE)) THEN NULL ELSE CAST(avg(delivery_days) AS DOUBLE) END) AS DOUBLE) WHEN abs(CAST((CASE WHEN isnan(CAST(avg(delivery_days) AS DOUBLE)) THEN NULL ELSE CAST(avg(delivery_days) AS DOUBLE) END) AS DOUBLE)) >= 1e17 THEN CAST((CASE WHEN isnan(CAST(avg(delivery_days) AS DOUBLE)) THEN NULL ELSE CAST(avg(delivery_days) AS DOUBLE) END) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CASE WHEN isnan(CAST(avg(delivery_days) AS DOUBLE)) THEN NULL ELSE CAST(avg(delivery_days) AS DOUBLE) END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS mean,
       (CASE WHEN (CASE WHEN isnan(stddev_samp(CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(delivery_days) AS DOUBLE)) OR isnan(CAST(avg(delivery_days) AS DOUBLE)) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(delivery_days) AS DOUBLE)) OR isnan(CAST(avg(delivery_days) AS DOUBLE)) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0)) END) IS NULL OR isnan(CAST((CASE WHEN isnan(stddev_samp(CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(delivery_days) AS DOUBLE)) OR isnan(CAST(avg(delivery_days) AS DOUBLE)) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(delivery_days) AS DOUBLE)) OR isnan(CAST(avg(delivery_days) AS DOUBLE)) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE)) OR isinf(CAST((CASE WHEN isnan(stddev_samp(CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(delivery_days) AS DOUBLE)) OR isnan(CAST(avg(delivery_days) AS DOUBLE)) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(delivery_days) AS DOUBLE)) OR isnan(CAST(avg(delivery_days) AS DOUBLE)) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE)) THEN CAST((CASE WHEN isnan(stddev_samp(CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(delivery_days) AS DOUBLE)) OR isnan(CAST(avg(delivery_days) AS DOUBLE)) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(delivery_days) AS DOUBLE)) OR isnan(CAST(avg(delivery_days) AS DOUBLE)) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE) WHEN abs(CAST((CASE WHEN isnan(stddev_samp(CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(delivery_days) AS DOUBLE)) OR isnan(CAST(avg(delivery_days) AS DOUBLE)) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(delivery_days) AS DOUBLE)) OR isnan(CAST(avg(delivery_days) AS DOUBLE)) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE)) >= 1e17 THEN CAST((CASE WHEN isnan(stddev_samp(CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(delivery_days) AS DOUBLE)) OR isnan(CAST(avg(delivery_days) AS DOUBLE)) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(delivery_days) AS DOUBLE)) OR isnan(CAST(avg(delivery_days) AS DOUBLE)) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CASE WHEN isnan(stddev_samp(CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(delivery_days) AS DOUBLE)) OR isnan(CAST(avg(delivery_days) AS DOUBLE)) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0))) THEN NULL ELSE stddev_samp(CAST(delivery_days AS DOUBLE) - coalesce((SELECT CASE WHEN isinf(CAST(avg(delivery_days) AS DOUBLE)) OR isnan(CAST(avg(delivery_days) AS DOUBLE)) THEN 0 ELSE CAST(avg(delivery_days) AS DOUBLE) END FROM s), 0)) END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS std_dev,
       (CASE WHEN (min(CAST(delivery_days AS DOUBLE))) IS NULL OR isnan(CAST((min(CAST(delivery_days AS DOUBLE))) AS DOUBLE)) OR isinf(CAST((min(CAST(delivery_days AS DOUBLE))) AS DOUBLE)) THEN CAST((min(CAST(delivery_days AS DOUBLE))) AS DOUBLE) WHEN abs(CAST((min(CAST(delivery_days AS DOUBLE))) AS DOUBLE)) >= 1e17 THEN CAST((min(CAST(delivery_days AS DOUBLE))) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((min(CAST(delivery_days AS DOUBLE))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS min,
       (CASE WHEN (quantile_cont(CAST(delivery_days AS DOUBLE), 0.25)) IS NULL OR isnan(CAST((quantile_cont(CAST(delivery_days AS DOUBLE), 0.25)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(delivery_days AS DOUBLE), 0.25)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(delivery_days AS DOUBLE), 0.25)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(delivery_days AS DOUBLE), 0.25)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(delivery_days AS DOUBLE), 0.25)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(delivery_days AS DOUBLE), 0.25)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS p25,
       (CASE WHEN (quantile_cont(CAST(delivery_days AS DOUBLE), 0.5)) IS NULL OR isnan(CAST((quantile_cont(CAST(delivery_days AS DOUBLE), 0.5)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(delivery_days AS DOUBLE), 0.5)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(delivery_days AS DOUBLE), 0.5)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(delivery_days AS DOUBLE), 0.5)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(delivery_days AS DOUBLE), 0.5)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(delivery_days AS DOUBLE), 0.5)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS median,
       (CASE WHEN (quantile_cont(CAST(delivery_days AS DOUBLE), 0.75)) IS NULL OR isnan(CAST((quantile_cont(CAST(delivery_days AS DOUBLE), 0.75)) AS DOUBLE)) OR isinf(CAST((quantile_cont(CAST(delivery_days AS DOUBLE), 0.75)) AS DOUBLE)) THEN CAST((quantile_cont(CAST(delivery_days AS DOUBLE), 0.75)) AS DOUBLE) WHEN abs(CAST((quantile_cont(CAST(delivery_days AS DOUBLE), 0.75)) AS DOUBLE)) >= 1e17 THEN CAST((quantile_cont(CAST(delivery_days AS DOUBLE), 0.75)) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((quantile_cont(CAST(delivery_days AS DOUBLE), 0.75)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS p75,
       (CASE WHEN (max(CAST(delivery_days AS DOUBLE))) IS NULL OR isnan(CAST((max(CAST(delivery_days AS DOUBLE))) AS DOUBLE)) OR isinf(CAST((max(CAST(delivery_days AS DOUBLE))) AS DOUBLE)) THEN CAST((max(CAST(delivery_days AS DOUBLE))) AS DOUBLE) WHEN abs(CAST((max(CAST(delivery_days AS DOUBLE))) AS DOUBLE)) >= 1e17 THEN CAST((max(CAST(delivery_days AS DOUBLE))) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((max(CAST(delivery_days AS DOUBLE))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) + 0.0 END) AS max
FROM s
