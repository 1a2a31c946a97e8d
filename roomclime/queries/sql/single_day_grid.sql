-- uses: day_profile, picked_days
SELECT pick_id, room, day, strftime(day, '%d/%m/%Y') AS label, grid.* EXCLUDE (room, day)
FROM picked_days
JOIN (
    SELECT * FROM (SELECT room, day, printf('h%02d', hour) AS name, temp FROM day_profile)
    PIVOT (first(temp) FOR name IN (
        h00, h01, h02, h03, h04, h05, h06, h07, h08, h09, h10, h11,
        h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23))
) grid USING (room, day)
