-- uses: hourly_hundredths, month_names
SELECT room, grain,
       CASE grain WHEN 'year' THEN strftime(start, '%Y')
                  WHEN 'month' THEN strftime(start, '%Y-%m')
                  ELSE strftime(start, '%Y-%m-%d') END AS bucket_key,
       CASE grain WHEN 'year' THEN strftime(start, '%Y')
                  WHEN 'month' THEN left(month_name, 3) || strftime(start, ' %Y')
                  ELSE strftime(start, '%d/%m') END AS label,
       round(sum(temp_e2) / count(*)) / 100 AS temp,
       round(sum(rh_e2) / count(*)) / 100 AS rh
FROM (
    SELECT *, date_trunc(grain, hour_start) AS start
    FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM hourly_hundredths)
)
JOIN month_names ON month_of_year = month(start)
GROUP BY ALL
