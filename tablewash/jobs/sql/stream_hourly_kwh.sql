-- Hourly consumption per meter over current versions; watt-hours converted to kWh.
WITH m AS (
  SELECT reading_id, meter_id, read_at, received_at,
         CASE WHEN isnan(kwh) THEN NULL ELSE kwh END AS kwh,
         CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
         unit, quality_flag
  FROM meter_reads),
latest AS (
  SELECT * FROM (SELECT m.*, row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) AS k FROM m) WHERE k = 1)
SELECT meter_id, date_trunc('hour', read_at) AS hour_start, count(*) AS readings,
       sum(CASE WHEN unit = 'Wh' THEN kwh / 1000.0 ELSE kwh END) AS kwh_sum,
       count_if(kwh IS NULL) AS null_kwh
FROM latest GROUP BY meter_id, date_trunc('hour', read_at)
