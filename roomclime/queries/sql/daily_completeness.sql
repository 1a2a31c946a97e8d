-- uses: valid_readings
WITH hours AS (
    SELECT room, date_trunc('hour', ts) AS hour_start, count(*) AS n,
           count(DISTINCT minute(ts)) AS minutes,
           median(minutes) OVER (PARTITION BY room) AS pace
    FROM valid_readings
    GROUP BY room, hour_start
)
SELECT room, hour_start::DATE AS day, sum(n)::BIGINT AS n, count(*)::INT AS n_hours,
       sum(minutes)::INT AS n_minutes,
       round_even(sum(least(minutes, pace)) * 1000 / (24 * max(pace)), 0) / 10 AS complete_pct
FROM hours
GROUP BY room, day
