-- uses: instants
WITH timed AS (
    SELECT *, epoch_us(lead(ts) OVER (PARTITION BY room ORDER BY ts)) - epoch_us(ts) AS gap,
           CASE WHEN gap <= 3600000000 THEN gap ELSE 60000000 END AS micros
    FROM instants
)
SELECT room, sum(micros) / 60000000 AS covered_minutes,
       round_even(sum(micros * temp_ok::INT) * 1000 / sum(micros), 0) / 10 AS temp_pct,
       round_even(sum(micros * rh_ok::INT) * 1000 / sum(micros), 0) / 10 AS rh_pct,
       round_even(sum(micros * (temp_ok AND rh_ok)::INT) * 1000 / sum(micros), 0) / 10 AS both_pct
FROM timed
GROUP BY room
