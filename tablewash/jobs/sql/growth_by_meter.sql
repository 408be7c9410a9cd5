-- Reading-over-reading change of kwh per meter in read_at order, current versions only.
WITH m AS (
  SELECT reading_id, meter_id, read_at, received_at,
         CASE WHEN isnan(kwh) THEN NULL ELSE kwh END AS kwh,
         CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
         unit, quality_flag
  FROM meter_reads),
latest AS (
  SELECT * FROM (SELECT m.*, row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) AS k FROM m) WHERE k = 1),
w AS (SELECT reading_id, meter_id, read_at, kwh,
             last_value(kwh IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY read_at, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
      FROM latest),
g AS (SELECT reading_id, (coalesce(kwh, p) / p - 1) * 100 AS raw FROM w WHERE p IS NOT NULL AND p <> 0)
SELECT w.reading_id, w.meter_id, w.read_at, w.kwh,
       CASE WHEN g.raw IS NULL OR isnan(g.raw) OR isinf(g.raw) THEN NULL ELSE (CASE WHEN (g.raw) IS NULL OR isnan(CAST((g.raw) AS DOUBLE)) OR isinf(CAST((g.raw) AS DOUBLE)) THEN CAST((g.raw) AS DOUBLE) WHEN abs(CAST((g.raw) AS DOUBLE)) >= 1e17 THEN CAST((g.raw) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((g.raw) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) + 0.0 END) END AS kwh_growth
FROM w LEFT JOIN g ON g.reading_id = w.reading_id
