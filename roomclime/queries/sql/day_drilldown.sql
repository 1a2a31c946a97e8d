-- uses: week_lookup, day_comfort, comfort_share
SELECT pick_id, week_start, coalesce(n_points, 0) AS n_points,
       d.both_pct AS day_both_pct, c.both_pct AS all_both_pct
FROM day_picks
JOIN week_lookup USING (pick_id, room)
JOIN comfort_share c USING (room)
LEFT JOIN day_comfort d ON d.room = c.room AND d.day = picked_day
