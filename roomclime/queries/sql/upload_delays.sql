-- uses: valid_uploads
SELECT room, count(*) AS n, count(*) FILTER (hours < 0) AS n_early,
       round_even(count_if(hours <= 1) * 1000 / count(*), 0) / 10 AS within_hour_pct,
       round_even(count_if(hours <= 24) * 1000 / count(*), 0) / 10 AS within_day_pct,
       round_even(count_if(hours <= 168) * 1000 / count(*), 0) / 10 AS within_week_pct,
       floor(max(hours))::BIGINT AS longest_hours
FROM (SELECT room, (epoch_us(received_at) - epoch_us(ts)) / 3600000000 AS hours FROM valid_uploads)
GROUP BY room
