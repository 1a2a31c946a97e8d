-- uses: room_summary, latest_week, comfort_share
SELECT room,
       format('Del {} al {} · {:,} lecturas',
              strftime(date_start, '%d/%m/%Y'), strftime(date_end, '%d/%m/%Y'), n) AS header,
       label AS week_label,
       printf('%.1f °C', w.temp_max + 0.0) AS temp_max_card,
       printf('%.1f °C', w.temp_min + 0.0) AS temp_min_card,
       w.rh_max || '%' AS rh_max_card,
       w.rh_min || '%' AS rh_min_card,
       temp_pct, rh_pct, both_pct, date_end AS last_day
FROM room_summary JOIN latest_week w USING (room) JOIN comfort_share USING (room)
