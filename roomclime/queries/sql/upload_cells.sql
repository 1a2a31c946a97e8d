-- The uploaded rows, which already come as text cells.
SELECT * FROM upload_rows
