-- The day that each pick for a known room asks for; without a date, the room's last.
-- uses: valid_readings
SELECT pick_id, room, coalesce(picked_day, last_day) AS day
FROM day_picks
JOIN (SELECT room, max(ts)::DATE AS last_day FROM valid_readings GROUP BY room) USING (room)
