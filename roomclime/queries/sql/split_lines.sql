-- Every archived line with its cells, unquoted.
SELECT *,
       [regexp_replace(cell, '^"(.*)"$', '\1')
        FOR cell IN regexp_extract_all(
            CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '')
                 ELSE line_text END || ',',
            '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
FROM csv_lines
