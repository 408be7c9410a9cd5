-- First arrival of every reading: the version with the smallest received_at.
WITH m AS (
  SELECT reading_id, meter_id, read_at, received_at,
         CASE WHEN isnan(kwh) THEN NULL ELSE kwh END AS kwh,
         CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
         unit, quality_flag
  FROM meter_reads)
SELECT reading_id, meter_id, read_at, received_at, kwh, temperature_c, unit, quality_flag
FROM (SELECT m.*, row_number() OVER (PARTITION BY reading_id ORDER BY received_at) AS k FROM m) WHERE k = 1
