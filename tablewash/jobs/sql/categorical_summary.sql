-- Frequency table of carrier, nulls as Missing, ranked by frequency then value.
WITH v AS (SELECT coalesce(carrier, 'Missing') AS value FROM shipments),
f AS (SELECT value, count(*) AS frequency FROM v GROUP BY value),
n AS (SELECT count(*) AS n_rows FROM shipments)
SELECT value, frequency, (CASE WHEN (CAST(frequency AS DOUBLE) / n_rows * 100) IS NULL OR isnan(CAST((CAST(frequency AS DOUBLE) / n_rows * 100) AS DOUBLE)) OR isinf(CAST((CAST(frequency AS DOUBLE) / n_rows * 100) AS DOUBLE)) THEN CAST((CAST(frequency AS DOUBLE) / n_rows * 100) AS DOUBLE) WHEN abs(CAST((CAST(frequency AS DOUBLE) / n_rows * 100) AS DOUBLE)) >= 1e17 THEN CAST((CAST(frequency AS DOUBLE) / n_rows * 100) AS DOUBLE) ELSE CAST(round_even(CAST(CAST(CAST((CAST(frequency AS DOUBLE) / n_rows * 100) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) + 0.0 END) AS percentage,
       CAST(row_number() OVER (ORDER BY frequency DESC, value) AS INTEGER) AS freq_rank
FROM f, n
