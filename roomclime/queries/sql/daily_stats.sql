-- uses: scaled_readings
SELECT room, ts::DATE AS day, count(*) AS n,
       min(temp) AS temp_min, max(temp) AS temp_max,
       round_even(sum(temp_e6) / (count(*) * 10000), 0) / 100 AS temp_avg,
       min(rh) AS rh_min, max(rh) AS rh_max,
       round_even(sum(rh_e6) / (count(*) * 100000), 0) / 10 AS rh_avg
FROM scaled_readings
GROUP BY ALL
