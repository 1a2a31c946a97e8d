-- uses: room_sources, data_lines
SELECT room, file_path,
       count(line_no) AS n_read,
       count(line_no) FILTER (kept) AS n_kept,
       count(line_no) FILTER (NOT kept) AS n_dropped,
       count(line_no) FILTER (ts IS NULL) AS bad_date,
       count(line_no) FILTER (temp IS NULL) AS bad_temp,
       count(line_no) FILTER (rh IS NULL) AS bad_rh
FROM room_sources LEFT JOIN data_lines USING (file_path)
WHERE status = 'loaded'
GROUP BY room, file_path
