-- uses: scaled_readings, month_names
WITH cells AS (
    SELECT room, month(ts)::INT AS month_of_year, hour(ts) AS hour,
           round_even(sum(temp_e6) / (count(*) * 100000), 0) / 10 AS temp
    FROM scaled_readings
    GROUP BY ALL
)
SELECT room, month_of_year, hour::INT AS hour, month_name, temp
FROM (SELECT DISTINCT room, month_of_year, unnest(range(24)) AS hour FROM cells)
LEFT JOIN cells USING (room, month_of_year, hour)
JOIN month_names USING (month_of_year)
