-- uses: numbered_readings
SELECT room, day,
       list(hm ORDER BY place) AS hm, list(temp ORDER BY place) AS temp,
       list(rh ORDER BY place) AS rh, list(dpt ORDER BY place) AS dpt,
       list(vpd ORDER BY place) AS vpd, list(abs_hum ORDER BY place) AS abs_hum
FROM numbered_readings
GROUP BY room, day
