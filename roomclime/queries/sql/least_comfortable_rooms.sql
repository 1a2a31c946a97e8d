-- uses: scaled_readings
SELECT month_start,
       (row_number() OVER (PARTITION BY month_start ORDER BY both_pct, n DESC, room))::INT AS place,
       room, n, both_pct
FROM (
    SELECT room, date_trunc('month', ts)::DATE AS month_start, count(*) AS n,
           round_even(count_if(temp_ok AND rh_ok) * 1000 / count(*), 0) / 10 AS both_pct
    FROM scaled_readings
    GROUP BY ALL
)
QUALIFY place <= 10
