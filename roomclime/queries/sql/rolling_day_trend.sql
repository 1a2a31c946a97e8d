-- uses: hourly_hundredths
SELECT room, hour_start, temp_e2 / 100 AS temp,
       (count(*) OVER w)::INT AS n_hours,
       round(sum(temp_e2) OVER w / count(*) OVER w) / 100 AS temp_24h,
       min(temp_e2) OVER w / 100 AS low_24h,
       max(temp_e2) OVER w / 100 AS high_24h
FROM hourly_hundredths
WINDOW w AS (PARTITION BY room ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING)
