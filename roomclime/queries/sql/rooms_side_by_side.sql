-- uses: room_comparison
WITH slots AS (
    SELECT pick_id, coalesce(metric, 'temp') AS metric, coalesce(grain, 'month') AS grain,
           unnest(rooms) AS room, generate_subscripts(rooms, 1) AS slot
    FROM compare_picks
    WHERE coalesce(metric, 'temp') IN ('temp', 'rh')
), buckets AS (
    SELECT DISTINCT pick_id, bucket_key FROM slots JOIN room_comparison USING (room, grain)
)
SELECT pick_id, bucket_key,
       list(CASE metric WHEN 'temp' THEN temp ELSE rh END ORDER BY slot) AS room_values
FROM buckets JOIN slots USING (pick_id) LEFT JOIN room_comparison USING (room, grain, bucket_key)
GROUP BY pick_id, bucket_key
