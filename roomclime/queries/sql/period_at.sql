-- uses: period_extremes
WITH periods AS (
    SELECT room, grain,
           (row_number() OVER (PARTITION BY room, grain ORDER BY period_start) - 1)::INT
               AS period_index,
           (count(*) OVER (PARTITION BY room, grain))::INT AS n_periods,
           * EXCLUDE (room, grain)
    FROM period_extremes
    WHERE grain <> 'all'
)
SELECT pick_id, periods.*
FROM period_picks pick
JOIN periods ON periods.room = pick.room AND periods.grain = coalesce(pick.grain, 'week')
WHERE periods.period_index = least(coalesce(pick.period_index, 0), n_periods - 1)
