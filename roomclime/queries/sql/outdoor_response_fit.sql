-- uses: hourly_hundredths
WITH sums AS (
    SELECT i.room, lag_hours::INT AS lag_hours, count(*) AS n_pairs,
           sum(o.temp_e2) AS sum_x, sum(i.temp_e2) AS sum_y,
           n_pairs * sum(o.temp_e2 * o.temp_e2) - sum_x * sum_x AS xx,
           n_pairs * sum(o.temp_e2 * i.temp_e2) - sum_x * sum_y AS xy,
           n_pairs * sum(i.temp_e2 * i.temp_e2) - sum_y * sum_y AS yy
    FROM (SELECT *, unnest(range(13)) AS lag_hours FROM hourly_hundredths) i
    JOIN hourly_hundredths o ON o.hour_start = i.hour_start - to_hours(lag_hours)
    WHERE i.room <> 'Intemperie' AND o.room = 'Intemperie'
    GROUP BY i.room, lag_hours
)
SELECT room, lag_hours, n_pairs, xy / xx AS slope,
       (sum_y - slope * sum_x) / (n_pairs * 100) AS intercept,
       slope * (xy / yy) AS r2
FROM sums
WHERE n_pairs >= 24 AND xx > 0 AND yy > 0
QUALIFY row_number() OVER (PARTITION BY room ORDER BY round(r2, 6) DESC, lag_hours) = 1
