-- Each distinct room and time, with what its readings have in common.
-- uses: scaled_readings
SELECT room, ts, count(*) AS n, bool_and(temp_ok) AS temp_ok, bool_and(rh_ok) AS rh_ok,
       min(temp) AS temp_min, max(temp) AS temp_max, min(rh) AS rh_min, max(rh) AS rh_max
FROM scaled_readings
GROUP BY room, ts
