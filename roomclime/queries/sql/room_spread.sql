-- uses: room_comparison
SELECT day, n_rooms, temps[1] AS temp_min,
       temps[ceil(10 * n_rooms / 100)::INT] AS temp_p10,
       temps[ceil(50 * n_rooms / 100)::INT] AS temp_p50,
       temps[ceil(90 * n_rooms / 100)::INT] AS temp_p90,
       temps[n_rooms] AS temp_max, coldest_room, warmest_room
FROM (
    SELECT bucket_key::DATE AS day, count(*) AS n_rooms, list(temp ORDER BY temp) AS temps,
           first(room ORDER BY temp, room) AS coldest_room,
           first(room ORDER BY temp DESC, room) AS warmest_room
    FROM room_comparison
    WHERE grain = 'day'
    GROUP BY bucket_key
)
