-- The rows of text_cells with a time and five numbers, each null if its cell is unreadable.
SELECT * EXCLUDE (numbers),
       numbers[1] AS temp, numbers[2] AS rh, numbers[3] AS dpt, numbers[4] AS vpd,
       numbers[5] AS abs_hum
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(
                    date_text, ' *\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)? *')
                THEN try_strptime(trim(date_text, ' '), ['%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S'])
           END AS ts,
           [CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                      AND isfinite(TRY_CAST(trim(cell, ' ') AS DOUBLE))
                 THEN TRY_CAST(trim(cell, ' ') AS DOUBLE) END
            FOR cell IN [temp_text, rh_text, dpt_text, vpd_text, abs_hum_text]] AS numbers
    FROM text_cells
)
