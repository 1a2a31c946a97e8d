-- uses: daily_detail, picked_days
SELECT * EXCLUDE (ts) FROM daily_detail SEMI JOIN picked_days USING (room, day)
