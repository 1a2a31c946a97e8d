-- uses: valid_readings
SELECT room, day, strftime(day, '%d/%m/%Y') AS label,
       min(day) OVER (PARTITION BY room) AS first_day,
       max(day) OVER (PARTITION BY room) AS last_day
FROM (SELECT DISTINCT room, ts::DATE AS day FROM valid_readings)
