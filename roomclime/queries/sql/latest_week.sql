-- uses: weekly_extremes
SELECT * FROM weekly_extremes QUALIFY week_start = max(week_start) OVER (PARTITION BY room)
