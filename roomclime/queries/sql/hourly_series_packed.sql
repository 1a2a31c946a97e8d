-- uses: hourly_rollup
SELECT room,
       list(strftime(hour_start, '%Y-%m-%dT%H:%M') ORDER BY hour_start) AS t,
       list(temp ORDER BY hour_start) AS temp,
       list(temp_min ORDER BY hour_start) AS temp_min,
       list(temp_max ORDER BY hour_start) AS temp_max,
       list(rh ORDER BY hour_start) AS rh,
       list(dpt ORDER BY hour_start) AS dpt,
       list(vpd ORDER BY hour_start) AS vpd,
       list(abs_hum ORDER BY hour_start) AS abs_hum
FROM hourly_rollup
GROUP BY room
