-- uses: text_cells = file_cells, typed_cells
SELECT *, ts IS NOT NULL AND temp IS NOT NULL AND rh IS NOT NULL AS kept FROM typed_cells
