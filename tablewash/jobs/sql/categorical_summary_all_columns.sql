-- Frequency tables of every non-numeric column of shipments, values as text.
WITH v AS (
  SELECT 'shipment_ref' AS "column", coalesce(shipment_ref, 'Missing') AS value FROM shipments
  UNION ALL
  SELECT 'warehouse' AS "column", coalesce(warehouse, 'Missing') AS value FROM shipments
  UNION ALL
  SELECT 'carrier' AS "column", coalesce(carrier, 'Missing') AS value FROM shipments
  UNION ALL
  SELECT 'is_express' AS "column", coalesce(CASE WHEN is_express THEN 'True' WHEN NOT is_express THEN 'False' END, 'Missing') AS value FROM shipments
  UNION ALL
  SELECT 'shipped_at' AS "column", coalesce(CASE WHEN microsecond(shipped_at) % 1000000 = 0 THEN strftime(shipped_at, '%Y-%m-%d %H:%M:%S') ELSE strftime(shipped_at, '%Y-%m-%d %H:%M:%S.%f') END, 'Missing') AS value FROM shipments
  UNION ALL
  SELECT 'status' AS "column", coalesce(status, 'Missing') AS value FROM shipments
  UNION ALL
  SELECT 'notes' AS "column", coalesce(notes, 'Missing') AS value FROM shipments),
n AS (SELECT count(*) AS n_rows FROM shipments)
SELECT "column", value, count(*) AS frequency, (CASE WHEN (CAST(count(*) AS DOUBLE) / min(n_rows) * 100) IS NULL OR isnan(CAST((CAST(count(*) AS DOUBLE) / min(n_rows) * 100) AS DOUBLE)) OR isinf(CAST((CAST(count(*) AS DOUBLE) / min(n_rows) * 100) AS DOUBLE)) THEN CAST((CAST(count(*) AS DOUBLE) / min(n_rows) * 100) AS DOUBLE) WHEN abs(CAST((CAST(count(*) AS DOUBLE) / min(n_rows) * 100) AS DOUBLE)) >= 1e17 THEN CAST((CAST(count(*) AS DOUBLE) / min(n_rows) * 100) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CAST(count(*) AS DOUBLE) / min(n_rows) * 100) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) + 0.0 END) AS percentage
FROM v, n GROUP BY "column", value
