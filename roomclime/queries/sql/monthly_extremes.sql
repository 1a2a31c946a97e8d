-- uses: period_extremes, month_names
SELECT room, period_start AS month_start, month_name || ' ' || year(period_start) AS label,
       period_extremes.* EXCLUDE (room, grain, period_start)
FROM period_extremes JOIN month_names ON month_of_year = month(period_start)
WHERE grain = 'month'
