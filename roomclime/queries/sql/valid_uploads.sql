-- uses: text_cells = upload_cells, typed_cells
SELECT upload_id, line_no, room, received_at, ts, temp, rh, dpt, vpd, abs_hum
FROM typed_cells
WHERE ts IS NOT NULL AND temp IS NOT NULL AND rh IS NOT NULL
