-- uses: hourly_hundredths
SELECT i.room, hour_start::DATE AS day, count(*)::INT AS n_hours,
       round(sum(i.temp_e2) / count(*)) / 100 AS indoor_temp,
       round(sum(o.temp_e2) / count(*)) / 100 AS outdoor_temp,
       round(sum(i.temp_e2 - o.temp_e2) / count(*)) / 100 AS temp_gap,
       round(sum(i.rh_e2 - o.rh_e2) / count(*)) / 100 AS rh_gap
FROM hourly_hundredths i JOIN hourly_hundredths o USING (hour_start)
WHERE i.room <> 'Intemperie' AND o.room = 'Intemperie'
GROUP BY ALL
