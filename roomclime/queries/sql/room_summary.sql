-- uses: scaled_readings, period_extremes
SELECT room, temp_max, temp_max_when, temp_min, temp_min_when, rh_max, rh_min,
       rh_avg, date_start, date_end, n
FROM period_extremes
JOIN (
    SELECT room, round_even(sum(rh_e6) / (count(*) * 100000), 0) / 10 AS rh_avg,
           min(ts)::DATE AS date_start, max(ts)::DATE AS date_end, count(*) AS n
    FROM scaled_readings
    GROUP BY room
) USING (room)
WHERE grain = 'all'
