-- uses: day_hour_grid, month_hour_grid
SELECT room, kind, list(label ORDER BY place) AS row_labels, list(hours ORDER BY place) AS z
FROM (
    SELECT room, 'day' AS kind, epoch(day) AS place, strftime(day, '%Y-%m-%d') AS label,
           list(temp ORDER BY hour) AS hours
    FROM day_hour_grid
    GROUP BY ALL
    UNION ALL
    SELECT room, 'month', month_of_year, month_name, list(temp ORDER BY hour)
    FROM month_hour_grid
    GROUP BY ALL
)
GROUP BY room, kind
