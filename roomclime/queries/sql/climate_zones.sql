-- uses: typical_day
WITH RECURSIVE links AS (
    SELECT a.room, b.room AS other
    FROM typical_day a JOIN typical_day b USING (hour)
    WHERE abs(round(a.temp * 100) - round(b.temp * 100)) <= 100
    GROUP BY ALL
    HAVING count(*) = 24
), reached AS (
    SELECT DISTINCT room, room AS other FROM typical_day
    UNION
    SELECT reached.room, links.other FROM reached JOIN links ON links.room = reached.other
)
SELECT room, min(other) AS zone, count(*) AS zone_size FROM reached GROUP BY room
