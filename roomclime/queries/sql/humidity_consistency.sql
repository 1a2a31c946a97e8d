-- uses: valid_readings
WITH derived AS (
    SELECT *,
           CASE WHEN temp BETWEEN -40 AND 50 AND rh > 0 AND rh <= 100
                THEN 0.61094 * exp(17.625 * temp / (temp + 243.04)) END AS saturation,
           saturation * rh / 100 AS pressure,
           ln(pressure / 0.61094) AS exponent
    FROM valid_readings
), tested AS (
    SELECT room, date_trunc('month', ts)::DATE AS month_start,
           unnest(['dpt', 'vpd', 'abs_hum']) AS measure,
           unnest([round(abs(dpt - 243.04 * exponent / (17.625 - exponent)), 6) > 1,
                   round(abs(vpd - (saturation - pressure)), 6) > 0.15,
                   round(abs(abs_hum - 2166.8 * pressure / (temp + 273.15)), 6) > 0.75]) AS is_off
    FROM derived
)
SELECT room, month_start, count(*) AS n, measure, count(is_off) AS n_checked,
       count(*) FILTER (is_off) AS n_off
FROM tested
GROUP BY ALL
