-- uses: hourly_hundredths
SELECT room, date_trunc('month', hour_start)::DATE AS month_start, count(*)::INT AS n_hours,
       sum(greatest(1800 - temp_e2, 0)) / 100 AS too_cold,
       sum(greatest(temp_e2 - 2400, 0)) / 100 AS too_warm,
       sum(greatest(4000 - rh_e2, 0)) / 100 AS too_dry,
       sum(greatest(rh_e2 - 6000, 0)) / 100 AS too_damp
FROM hourly_hundredths
GROUP BY ALL
