-- The extremes of each room's weeks and months, and of all its time.
-- uses: valid_readings
SELECT room, grain,
       CASE grain WHEN 'week' THEN date_trunc('week', ts)
                  WHEN 'month' THEN date_trunc('month', ts) END::DATE AS period_start,
       printf('%.1f', max(temp))::DOUBLE AS temp_max,
       first(ts ORDER BY temp DESC, ts) AS temp_max_when,
       printf('%.1f', min(temp))::DOUBLE AS temp_min,
       first(ts ORDER BY temp, ts) AS temp_min_when,
       trunc(max(rh))::BIGINT AS rh_max,
       first(ts ORDER BY rh DESC, ts) AS rh_max_when,
       trunc(min(rh))::BIGINT AS rh_min,
       first(ts ORDER BY rh, ts) AS rh_min_when
FROM (SELECT *, unnest(['week', 'month', 'all']) AS grain FROM valid_readings)
GROUP BY ALL
