-- The stored and the uploaded readings together.
-- uses: stored_readings = valid_readings, valid_uploads
SELECT *, false AS uploaded FROM stored_readings
UNION ALL
SELECT room, ts, temp, rh, dpt, vpd, abs_hum, true FROM valid_uploads
