-- Every valid reading as a rounded point, with its place in its room's day, from 0.
-- uses: valid_readings
SELECT room, ts::DATE AS day,
       row_number() OVER (
           PARTITION BY room, ts::DATE
           ORDER BY ts, r.temp, r.rh, r.dpt NULLS LAST, r.vpd NULLS LAST, r.abs_hum NULLS LAST
       ) - 1 AS place,
       ts, strftime(ts, '%H:%M') AS hm,
       printf('%.1f', r.temp)::DOUBLE AS temp,
       printf('%.0f', r.rh)::DOUBLE AS rh,
       printf('%.1f', r.dpt)::DOUBLE AS dpt,
       printf('%.2f', r.vpd)::DOUBLE AS vpd,
       printf('%.2f', r.abs_hum)::DOUBLE AS abs_hum
FROM valid_readings r
