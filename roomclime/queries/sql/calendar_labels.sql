-- uses: valid_readings, month_names
SELECT ts, ts::DATE AS day, hour(ts)::INT AS hour, month_of_year,
       strftime(ts, '%H:%M') AS hm,
       strftime(ts, '%H:00') AS hour_label,
       strftime(ts, '%Y-%m-%dT%H:%M') AS iso_minute,
       strftime(ts, '%d/%m/%Y %H:%M') AS when_label,
       strftime(ts, '%d/%m/%Y') AS day_label,
       strftime(ts, '%d/%m') AS day_short,
       date_trunc('week', ts)::DATE AS week_start,
       week_start + 6 AS week_end,
       strftime(week_start, '%d/%m/%Y') || ' – ' || strftime(week_end, '%d/%m/%Y') AS week_label,
       strftime(ts, '%Y-%m') AS month_key,
       month_name || ' ' || year(ts) AS month_label,
       left(month_name, 3) || ' ' || year(ts) AS month_short
FROM (SELECT DISTINCT ts FROM valid_readings)
JOIN month_names ON month_of_year = month(ts)
