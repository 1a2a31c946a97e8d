-- The data lines of usable files, with the cells under the required headers.
-- uses: split_lines, file_headers
SELECT file_path, line_no, line_text,
       cells[list_position(names, 'Date')] AS date_text,
       cells[list_position(names, 'Temperature_Celsius(℃)')] AS temp_text,
       cells[list_position(names, 'Relative_Humidity(%)')] AS rh_text,
       cells[list_position(names, 'DPT(℃)')] AS dpt_text,
       cells[list_position(names, 'VPD(kPa)')] AS vpd_text,
       cells[list_position(names, 'Abs Humidity(g/m³)')] AS abs_hum_text
FROM split_lines JOIN file_headers USING (file_path)
WHERE len(lacking) = 0 AND line_no > 1 AND trim(line_text, ' ') <> ''
