-- uses: period_extremes
SELECT room, period_start AS week_start, period_start + 6 AS week_end,
       strftime(week_start, '%d/%m/%Y') || ' – ' || strftime(week_end, '%d/%m/%Y') AS label,
       * EXCLUDE (room, grain, period_start)
FROM period_extremes
WHERE grain = 'week'
