-- uses: numbered_readings
SELECT room, day, place // 5 AS point_no, ts, hm, temp, rh, dpt, vpd, abs_hum
FROM numbered_readings
WHERE place % 5 = 0
