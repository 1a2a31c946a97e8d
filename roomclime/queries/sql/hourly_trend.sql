-- uses: hourly_rollup
SELECT pick_id, metric, hour_start,
       CASE metric WHEN 'temp' THEN temp WHEN 'rh' THEN rh WHEN 'dpt' THEN dpt
                   WHEN 'vpd' THEN vpd ELSE abs_hum END AS value,
       CASE WHEN metric = 'temp' THEN 18::DOUBLE END AS band_lo,
       CASE WHEN metric = 'temp' THEN 24::DOUBLE END AS band_hi
FROM (
    SELECT DISTINCT pick_id, room, zoom_from, zoom_to,
           unnest(coalesce(metric_names, ['temp', 'rh'])) AS metric
    FROM trend_picks
)
JOIN hourly_rollup USING (room)
WHERE metric IN ('temp', 'rh', 'dpt', 'vpd', 'abs_hum')
  AND hour_start BETWEEN coalesce(zoom_from, hour_start) AND coalesce(zoom_to, hour_start)
