-- uses: daily_detail
WITH cells AS (
    SELECT room, day, hour(ts) AS hour,
           round(sum(round(temp * 100)) / count(*)) / 100 AS temp,
           round(sum(round(rh * 10)) / count(*)) / 10 AS rh
    FROM daily_detail
    GROUP BY ALL
)
SELECT room, day, hour::INT AS hour, temp, rh
FROM (SELECT DISTINCT room, day, unnest(range(24)) AS hour FROM cells)
LEFT JOIN cells USING (room, day, hour)
