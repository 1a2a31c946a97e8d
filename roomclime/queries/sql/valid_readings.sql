-- The stored rows that have a time, a temperature and a humidity.
SELECT room, ts, temp, rh,
       CASE WHEN isfinite(dpt) THEN dpt END AS dpt,
       CASE WHEN isfinite(vpd) THEN vpd END AS vpd,
       CASE WHEN isfinite(abs_hum) THEN abs_hum END AS abs_hum
FROM readings
WHERE ts IS NOT NULL AND isfinite(temp) AND isfinite(rh)
