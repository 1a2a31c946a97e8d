-- Retiring changes no figure, so these are simply the figures of the original readings.
-- uses: scaled_readings, weekly_extremes
WITH weeks AS (
    SELECT room, date_trunc('week', ts)::DATE AS week_start,
           count(*) FILTER (ts < '2025-01-01') AS n_retired,
           count(*) FILTER (ts >= '2025-01-01') AS n_raw,
           round_even(sum(temp_e6) / (count(*) * 10000), 0) / 100 AS temp_avg,
           round_even(sum(rh_e6) / (count(*) * 100000), 0) / 10 AS rh_avg,
           round_even(count_if(temp_ok AND rh_ok) * 1000 / count(*), 0) / 10 AS both_pct
    FROM scaled_readings
    GROUP BY ALL
)
SELECT * EXCLUDE (week_end, label, temp_avg, rh_avg, both_pct), temp_avg, rh_avg, both_pct
FROM weeks JOIN weekly_extremes USING (room, week_start)
