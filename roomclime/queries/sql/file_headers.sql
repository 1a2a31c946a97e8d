-- Each file's header names, and the required ones that are not among them.
-- uses: split_lines
SELECT *,
       [name FOR name IN ['Date', 'Temperature_Celsius(℃)', 'Relative_Humidity(%)', 'DPT(℃)',
                          'VPD(kPa)', 'Abs Humidity(g/m³)']
        IF NOT list_contains(names, name)] AS lacking
FROM (
    SELECT file_path, coalesce(any_value(cells) FILTER (line_no = 1), []) AS names
    FROM split_lines
    GROUP BY file_path
)
