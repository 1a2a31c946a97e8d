-- uses: header_check
SELECT entry_no, room, file_path,
       CASE WHEN usable IS NULL THEN 'absent'
            WHEN NOT usable THEN 'refused'
            WHEN entry_no = max(entry_no) FILTER (usable) OVER (PARTITION BY room) THEN 'loaded'
            ELSE 'replaced' END AS status,
       coalesce(entry_no = min(entry_no) FILTER (NOT usable) OVER (), false) AS stops_strict_run
FROM room_list LEFT JOIN header_check USING (file_path)
