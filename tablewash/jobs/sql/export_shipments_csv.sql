-- shipments as CSV lines: header, then rows in row_id order, text as pandas writes it.
WITH s AS (
  SELECT row_id, file_id, shipment_ref, warehouse, carrier,
         CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         items, pallets, delivery_days, is_express, shipped_at, status, notes
  FROM shipments)
SELECT CAST(1 AS BIGINT) AS line_no, 'row_id,file_id,shipment_ref,warehouse,carrier,weight_kg,distance_km,cost,items,pallets,delivery_days,is_express,shipped_at,status,notes' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY row_id) AS line_no, coalesce(CASE WHEN CAST(row_id AS VARCHAR) LIKE '%,%' OR CAST(row_id AS VARCHAR) LIKE '%"%' OR CAST(row_id AS VARCHAR) LIKE '%' || chr(13) || '%' OR CAST(row_id AS VARCHAR) LIKE '%' || chr(10) || '%' THEN '"' || replace(CAST(row_id AS VARCHAR), '"', '""') || '"' ELSE CAST(row_id AS VARCHAR) END, '') || ',' || coalesce(CASE WHEN CAST(file_id AS VARCHAR) LIKE '%,%' OR CAST(file_id AS VARCHAR) LIKE '%"%' OR CAST(file_id AS VARCHAR) LIKE '%' || chr(13) || '%' OR CAST(file_id AS VARCHAR) LIKE '%' || chr(10) || '%' THEN '"' || replace(CAST(file_id AS VARCHAR), '"', '""') || '"' ELSE CAST(file_id AS VARCHAR) END, '') || ',' || coalesce(CASE WHEN shipment_ref LIKE '%,%' OR shipment_ref LIKE '%"%' OR shipment_ref LIKE '%' || chr(13) || '%' OR shipment_ref LIKE '%' || chr(10) || '%' THEN '"' || replace(shipment_ref, '"', '""') || '"' ELSE shipment_ref END, '') || ',' || coalesce(CASE WHEN warehouse LIKE '%,%' OR warehouse LIKE '%"%' OR warehouse LIKE '%' || chr(13) || '%' OR warehouse LIKE '%' || chr(10) || '%' THEN '"' || replace(warehouse, '"', '""') || '"' ELSE warehouse END, '') || ',' || coalesce(CASE WHEN carrier LIKE '%,%' OR carrier LIKE '%"%' OR carrier LIKE '%' || chr(13) || '%' OR carrier LIKE '%' || chr(10) || '%' THEN '"' || replace(carrier, '"', '""') || '"' ELSE carrier END, '') || ',' || coalesce(CASE WHEN CASE WHEN isinf(weight_kg) AND weight_kg > 0 THEN 'inf' WHEN isinf(weight_kg) THEN '-inf' ELSE CAST(weight_kg AS VARCHAR) END LIKE '%,%' OR CASE WHEN isinf(weight_kg) AND weight_kg > 0 THEN 'inf' WHEN isinf(weight_kg) THEN '-inf' ELSE CAST(weight_kg AS VARCHAR) END LIKE '%"%' OR CASE WHEN isinf(weight_kg) AND weight_kg > 0 THEN 'inf' WHEN isinf(weight_kg) THEN '-inf' ELSE CAST(weight_kg AS VARCHAR) END LIKE '%' || chr(13) || '%' OR CASE WHEN isinf(weight_kg) AND weight_kg > 0 THEN 'inf' WHEN isinf(weight_kg) THEN '-inf' ELSE CAST(weight_kg AS VARCHAR) END LIKE '%' || chr(10) || '%' THEN '"' || replace(CASE WHEN isinf(weight_kg) AND weight_kg > 0 THEN 'inf' WHEN isinf(weight_kg) THEN '-inf' ELSE CAST(weight_kg AS VARCHAR) END, '"', '""') || '"' ELSE CASE WHEN isinf(weight_kg) AND weight_kg > 0 THEN 'inf' WHEN isinf(weight_kg) THEN '-inf' ELSE CAST(weight_kg AS VARCHAR) END END, '') || ',' || coalesce(CASE WHEN CASE WHEN isinf(distance_km) AND distance_km > 0 THEN 'inf' WHEN isinf(distance_km) THEN '-inf' ELSE CAST(distance_km AS VARCHAR) END LIKE '%,%' OR CASE WHEN isinf(distance_km) AND distance_km > 0 THEN 'inf' WHEN isinf(distance_km) THEN '-inf' ELSE CAST(distance_km AS VARCHAR) END LIKE '%"%' OR CASE WHEN isinf(distance_km) AND distance_km > 0 THEN 'inf' WHEN isinf(distance_km) THEN '-inf' ELSE CAST(distance_km AS VARCHAR) END LIKE '%' || chr(13) || '%' OR CASE WHEN isinf(distance_km) AND distance_km > 0 THEN 'inf' WHEN isinf(distance_km) THEN '-inf' ELSE CAST(distance_km AS VARCHAR) END LIKE '%' || chr(10) || '%' THEN '"' || replace(CASE WHEN isinf(distance_km) AND distance_km > 0 THEN 'inf' WHEN isinf(distance_km) THEN '-inf' ELSE CAST(distance_km AS VARCHAR) END, '"', '""') || '"' ELSE CASE WHEN isinf(distance_km) AND distance_km > 0 THEN 'inf' WHEN isinf(distance_km) THEN '-inf' ELSE CAST(distance_km AS VARCHAR) END END, '') || ',' || coalesce(CASE WHEN CASE WHEN isinf(cost) AND cost > 0 THEN 'inf' WHEN isinf(cost) THEN '-inf' ELSE CAST(cost AS VARCHAR) END LIKE '%,%' OR CASE WHEN isinf(cost) AND cost > 0 THEN 'inf' WHEN isinf(cost) THEN '-inf' ELSE CAST(cost AS VARCHAR) END LIKE '%"%' OR CASE WHEN isinf(cost) AND cost > 0 THEN 'inf' WHEN isinf(cost) THEN '-inf' ELSE CAST(cost AS VARCHAR) END LIKE '%' || chr(13) || '%' OR CASE WHEN isinf(cost) AND cost > 0 THEN 'inf' WHEN isinf(cost) THEN '-inf' ELSE CAST(cost AS VARCHAR) END LIKE '%' || chr(10) || '%' THEN '"' || replace(CASE WHEN isinf(cost) AND cost > 0 THEN 'inf' WHEN isinf(cost) THEN '-inf' ELSE CAST(cost AS VARCHAR) END, '"', '""') || '"' ELSE CASE WHEN isinf(cost) AND cost > 0 THEN 'inf' WHEN isinf(cost) THEN '-inf' ELSE CAST(cost AS VARCHAR) END END, '') || ',' || coalesce(CASE WHEN CAST(items AS VARCHAR) LIKE '%,%' OR CAST(items AS VARCHAR) LIKE '%"%' OR CAST(items AS VARCHAR) LIKE '%' || chr(13) || '%' OR CAST(items AS VARCHAR) LIKE '%' || chr(10) || '%' THEN '"' || replace(CAST(items AS VARCHAR), '"', '""') || '"' ELSE CAST(items AS VARCHAR) END, '') || ',' || coalesce(CASE WHEN CAST(pallets AS VARCHAR) LIKE '%,%' OR CAST(pallets AS VARCHAR) LIKE '%"%' OR CAST(pallets AS VARCHAR) LIKE '%' || chr(13) || '%' OR CAST(pallets AS VARCHAR) LIKE '%' || chr(10) || '%' THEN '"' || replace(CAST(pallets AS VARCHAR), '"', '""') || '"' ELSE CAST(pallets AS VARCHAR) END, '') || ',' || coalesce(CASE WHEN CAST(delivery_days AS VARCHAR) LIKE '%,%' OR CAST(delivery_days AS VARCHAR) LIKE '%"%' OR CAST(delivery_days AS VARCHAR) LIKE '%' || chr(13) || '%' OR CAST(delivery_days AS VARCHAR) LIKE '%' || chr(10) || '%' THEN '"' || replace(CAST(delivery_days AS VARCHAR), '"', '""') || '"' ELSE CAST(delivery_days AS VARCHAR) END, '') || ',' || coalesce(CASE WHEN CASE WHEN is_express THEN 'True' WHEN NOT is_express THEN 'False' END LIKE '%,%' OR CASE WHEN is_express THEN 'True' WHEN NOT is_express THEN 'False' END LIKE '%"%' OR CASE WHEN is_express THEN 'True' WHEN NOT is_express THEN 'False' END LIKE '%' || chr(13) || '%' OR CASE WHEN is_express THEN 'True' WHEN NOT is_express THEN 'False' END LIKE '%' || chr(10) || '%' THEN '"' || replace(CASE WHEN is_express THEN 'True' WHEN NOT is_express THEN 'False' END, '"', '""') || '"' ELSE CASE WHEN is_express THEN 'True' WHEN NOT is_express THEN 'False' END END, '') || ',' || coalesce(CASE WHEN CASE WHEN (SELECT max(microsecond(shipped_at) % 1000000) FROM shipments) > 0 THEN strftime(shipped_at, '%Y-%m-%d %H:%M:%S.%f') ELSE strftime(shipped_at, '%Y-%m-%d %H:%M:%S') END LIKE '%,%' OR CASE WHEN (SELECT max(microsecond(shipped_at) % 1000000) FROM shipments) > 0 THEN strftime(shipped_at, '%Y-%m-%d %H:%M:%S.%f') ELSE strftime(shipped_at, '%Y-%m-%d %H:%M:%S') END LIKE '%"%' OR CASE WHEN (SELECT max(microsecond(shipped_at) % 1000000) FROM shipments) > 0 THEN strftime(shipped_at, '%Y-%m-%d %H:%M:%S.%f') ELSE strftime(shipped_at, '%Y-%m-%d %H:%M:%S') END LIKE '%' || chr(13) || '%' OR CASE WHEN (SELECT max(microsecond(shipped_at) % 1000000) FROM shipments) > 0 THEN strftime(shipped_at, '%Y-%m-%d %H:%M:%S.%f') ELSE strftime(shipped_at, '%Y-%m-%d %H:%M:%S') END LIKE '%' || chr(10) || '%' THEN '"' || replace(CASE WHEN (SELECT max(microsecond(shipped_at) % 1000000) FROM shipments) > 0 THEN strftime(shipped_at, '%Y-%m-%d %H:%M:%S.%f') ELSE strftime(shipped_at, '%Y-%m-%d %H:%M:%S') END, '"', '""') || '"' ELSE CASE WHEN (SELECT max(microsecond(shipped_at) % 1000000) FROM shipments) > 0 THEN strftime(shipped_at, '%Y-%m-%d %H:%M:%S.%f') ELSE strftime(shipped_at, '%Y-%m-%d %H:%M:%S') END END, '') || ',' || coalesce(CASE WHEN status LIKE '%,%' OR status LIKE '%"%' OR status LIKE '%' || chr(13) || '%' OR status LIKE '%' || chr(10) || '%' THEN '"' || replace(status, '"', '""') || '"' ELSE status END, '') || ',' || coalesce(CASE WHEN notes LIKE '%,%' OR notes LIKE '%"%' OR notes LIKE '%' || chr(13) || '%' OR notes LIKE '%' || chr(10) || '%' THEN '"' || replace(notes, '"', '""') || '"' ELSE notes END, '') AS line FROM s
