-- uses: valid_readings
WITH marked AS (
    SELECT *,
           coalesce(temp = lag(temp) OVER w AND rh = lag(rh) OVER w
                    AND ts <= lag(ts) OVER w + INTERVAL 60 MINUTES, false) AS continues
    FROM valid_readings
    WINDOW w AS (PARTITION BY room ORDER BY ts, temp, rh)
), numbered AS (
    SELECT *, count_if(NOT continues) OVER (PARTITION BY room ORDER BY ts, temp, rh) AS run
    FROM marked
)
SELECT room, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n, temp, rh
FROM numbered
GROUP BY room, run, temp, rh
HAVING end_ts >= start_ts + INTERVAL 180 MINUTES
