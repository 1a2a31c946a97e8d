-- uses: scaled_readings
WITH cells AS (
    SELECT room, hour(ts) AS hour,
           round_even(sum(temp_e6) / (count(*) * 10000), 0) / 100 AS temp,
           round_even(sum(rh_e6) / (count(*) * 100000), 0) / 10 AS rh
    FROM scaled_readings
    GROUP BY ALL
)
SELECT room, hour::INT AS hour, printf('%02d:00', hour) AS hour_label, temp, rh
FROM (SELECT DISTINCT room, unnest(range(24)) AS hour FROM cells)
LEFT JOIN cells USING (room, hour)
