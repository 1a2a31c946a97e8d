-- Valid readings with each measure also in whole millionths, which add up exactly.
-- uses: valid_readings
SELECT *,
       round(temp * 1e6)::HUGEINT AS temp_e6,
       round(rh * 1e6)::HUGEINT AS rh_e6,
       round(dpt * 1e6)::HUGEINT AS dpt_e6,
       round(vpd * 1e6)::HUGEINT AS vpd_e6,
       round(abs_hum * 1e6)::HUGEINT AS abs_hum_e6,
       temp BETWEEN 18 AND 24 AS temp_ok,
       rh BETWEEN 40 AND 60 AS rh_ok
FROM valid_readings
