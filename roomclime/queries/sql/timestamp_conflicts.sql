-- uses: valid_readings
SELECT room, ts, count(*) AS n, count(DISTINCT (temp, rh, dpt, vpd, abs_hum)) AS n_versions,
       min(temp) AS temp_min, max(temp) AS temp_max, min(rh) AS rh_min, max(rh) AS rh_max
FROM valid_readings
GROUP BY room, ts
HAVING count(*) > 1
