-- uses: weekly_extremes
WITH candidates AS (
    SELECT pick_id, room, picked_day,
           max(week_start) FILTER (picked_day BETWEEN week_start AND week_end) AS own_week,
           min(week_start) AS first_week, max(week_start) AS last_week
    FROM day_picks JOIN weekly_extremes USING (room)
    GROUP BY ALL
), resolved AS (
    SELECT pick_id, room,
           CASE WHEN own_week IS NOT NULL THEN 'inside'
                WHEN picked_day IS NULL OR picked_day < first_week THEN 'first'
                ELSE 'last' END AS resolution,
           CASE resolution WHEN 'inside' THEN own_week WHEN 'first' THEN first_week
                           ELSE last_week END AS week_start
    FROM candidates
)
SELECT * EXCLUDE (week_end, label) FROM resolved JOIN weekly_extremes USING (room, week_start)
