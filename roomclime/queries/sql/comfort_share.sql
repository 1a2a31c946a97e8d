-- uses: scaled_readings
SELECT room, 18::DOUBLE AS t_lo, 24::DOUBLE AS t_hi, 40::DOUBLE AS h_lo, 60::DOUBLE AS h_hi,
       round_even(count_if(temp_ok) * 1000 / count(*), 0) / 10 AS temp_pct,
       round_even(count_if(rh_ok) * 1000 / count(*), 0) / 10 AS rh_pct,
       round_even(count_if(temp_ok AND rh_ok) * 1000 / count(*), 0) / 10 AS both_pct
FROM scaled_readings
GROUP BY room
