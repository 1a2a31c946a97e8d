-- uses: scaled_readings
SELECT room, time_bucket(INTERVAL 5 MINUTES, ts) AS bucket_start, count(*) AS n,
       round_even(sum(temp_e6) / (count(*) * 10000), 0) / 100 AS temp,
       round_even(sum(rh_e6) / (count(*) * 100000), 0) / 10 AS rh
FROM scaled_readings
GROUP BY ALL
