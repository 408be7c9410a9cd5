-- kwh of meter 8800000000000001 over read_at, current versions only.
WITH m AS (
  SELECT reading_id, meter_id, read_at, received_at,
         CASE WHEN isnan(kwh) THEN NULL ELSE kwh END AS kwh,
         CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
         unit, quality_flag
  FROM meter_reads),
latest AS (
  SELECT * FROM (SELECT m.*, row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) AS k FROM m) WHERE k = 1)
SELECT reading_id, read_at AS x, kwh AS y, row_number() OVER (ORDER BY read_at, reading_id) AS point_no
FROM latest WHERE meter_id = 8800000000000001
