-- uses: data_lines
SELECT file_path, line_no, line_text,
       concat_ws('|', CASE WHEN ts IS NULL THEN 'date' END,
                      CASE WHEN temp IS NULL THEN 'temp' END,
                      CASE WHEN rh IS NULL THEN 'rh' END) AS reasons
FROM data_lines
WHERE NOT kept
