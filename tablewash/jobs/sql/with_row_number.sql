-- Each shipments row_id with its 1-based position.
SELECT row_id, row_number() OVER (ORDER BY row_id) AS row_number FROM shipments
