-- uses: scaled_readings
WITH cells AS (
    SELECT room, ts::DATE AS day, hour(ts) AS hour,
           round_even(sum(temp_e6) / (count(*) * 100000), 0) / 10 AS temp
    FROM scaled_readings
    GROUP BY ALL
)
SELECT room, day, hour::INT AS hour, temp
FROM (SELECT DISTINCT room, day, unnest(range(24)) AS hour FROM cells)
LEFT JOIN cells USING (room, day, hour)
