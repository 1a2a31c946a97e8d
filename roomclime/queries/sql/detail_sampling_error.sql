-- uses: scaled_readings, daily_detail, day_comfort
WITH whole_days AS (
    SELECT room, ts::DATE AS day, count(*) AS n,
           printf('%.1f', max(temp))::DOUBLE AS high, printf('%.1f', min(temp))::DOUBLE AS low,
           round_even(count_if(temp_ok AND rh_ok) * 1000 / count(*), 0) / 10 AS full_both_pct
    FROM scaled_readings
    GROUP BY ALL
), thinned_days AS (
    SELECT room, day, max(temp) AS point_high, min(temp) AS point_low FROM daily_detail GROUP BY ALL
)
SELECT room, day, n, n_points,
       round(high - point_high, 1) AS missed_high, round(point_low - low, 1) AS missed_low,
       full_both_pct, both_pct AS detail_both_pct
FROM whole_days JOIN thinned_days USING (room, day) JOIN day_comfort USING (room, day)
