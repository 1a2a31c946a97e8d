-- uses: valid_readings
SELECT room, lag(ts) OVER (PARTITION BY room ORDER BY ts) AS gap_start, ts AS gap_end,
       date_sub('minute', gap_start, gap_end) AS minutes,
       date_sub('hour', date_trunc('hour', gap_start), date_trunc('hour', gap_end)) - 1
           AS empty_hours
FROM (SELECT DISTINCT room, ts FROM valid_readings)
QUALIFY gap_end > gap_start + INTERVAL 60 MINUTES
