-- uses: day_hour_grid, month_hour_grid
SELECT d.room, day, d.hour, d.temp, m.temp AS usual_temp, round(d.temp - m.temp, 1) AS deviation
FROM day_hour_grid d
JOIN month_hour_grid m ON m.room = d.room AND m.month_of_year = month(day) AND m.hour = d.hour
WHERE abs(deviation) >= 2
