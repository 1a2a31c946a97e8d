-- uses: scaled_readings
SELECT room, date_trunc('hour', ts) AS hour_start,
       round_even(sum(temp_e6) / (count(*) * 10000), 0) / 100 AS temp,
       printf('%.0f', min(temp) * 100)::DOUBLE / 100 AS temp_min,
       printf('%.0f', max(temp) * 100)::DOUBLE / 100 AS temp_max,
       round_even(sum(rh_e6) / (count(*) * 100000), 0) / 10 AS rh,
       min(rh) AS rh_min,
       max(rh) AS rh_max,
       round_even(sum(dpt_e6) / (count(dpt) * 10000), 0) / 100 AS dpt,
       round_even(sum(vpd_e6) / (count(vpd) * 1000), 0) / 1000 AS vpd,
       round_even(sum(abs_hum_e6) / (count(abs_hum) * 10000), 0) / 100 AS abs_hum
FROM scaled_readings
GROUP BY room, hour_start
