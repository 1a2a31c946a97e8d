-- uses: instants
WITH marked AS (
    SELECT *, temp_ok AND rh_ok AS inside,
           ts > lag(ts) OVER (PARTITION BY room ORDER BY ts) + INTERVAL 60 MINUTES AS after_outage
    FROM instants
), numbered AS (
    SELECT *, count(*) FILTER (inside OR after_outage) OVER (PARTITION BY room ORDER BY ts) AS run
    FROM marked
)
SELECT room, min(ts) AS start_ts, max(ts) AS end_ts, sum(n)::BIGINT AS n,
       min(temp_min) AS temp_min, max(temp_max) AS temp_max,
       min(rh_min) AS rh_min, max(rh_max) AS rh_max
FROM numbered
WHERE NOT inside
GROUP BY room, run
