-- uses: valid_readings
WITH tested AS (
    SELECT band.band_id, room, date_trunc('month', ts)::DATE AS month_start,
           temp BETWEEN coalesce(band.t_lo, 18) AND coalesce(band.t_hi, 24) AS temp_ok,
           rh BETWEEN coalesce(band.h_lo, 40) AND coalesce(band.h_hi, 60) AS rh_ok
    FROM (SELECT *, unnest((SELECT list(b) FROM comfort_bands b)) AS band FROM valid_readings)
)
SELECT band_id, room, month_start, count(*) AS n,
       round_even(count_if(temp_ok) * 1000 / count(*), 0) / 10 AS temp_pct,
       round_even(count_if(rh_ok) * 1000 / count(*), 0) / 10 AS rh_pct,
       round_even(count_if(temp_ok AND rh_ok) * 1000 / count(*), 0) / 10 AS both_pct
FROM tested
GROUP BY ALL
