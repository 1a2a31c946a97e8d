-- uses: typical_day, day_profile
SELECT pick_id, t.hour, t.temp AS typical_temp, t.rh AS typical_rh,
       p.temp AS day_temp, p.rh AS day_rh
FROM day_picks
JOIN typical_day t USING (room)
LEFT JOIN day_profile p ON p.room = t.room AND p.day = picked_day AND p.hour = t.hour
