-- uses: daily_stats
SELECT room, kind,
       (row_number() OVER (PARTITION BY room, kind ORDER BY sort_key, day))::INT AS place,
       day, value
FROM (
    SELECT room, day,
           unnest(['warmest', 'coldest', 'dampest', 'driest']) AS kind,
           unnest([temp_avg, temp_avg, rh_avg, rh_avg]) AS value,
           unnest([-temp_avg, temp_avg, -rh_avg, rh_avg]) AS sort_key
    FROM daily_stats
)
QUALIFY place <= 5
