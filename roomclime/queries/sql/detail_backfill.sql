-- uses: valid_readings = all_readings, daily_detail
SELECT room, day, point_no, ts, temp, rh, rebuilt
FROM daily_detail
JOIN (
    SELECT room, ts::DATE AS day, bool_or(uploaded) AS rebuilt FROM valid_readings GROUP BY ALL
) USING (room, day)
