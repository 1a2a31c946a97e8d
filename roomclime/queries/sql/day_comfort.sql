-- uses: daily_detail
SELECT room, day, count(*) AS n_points,
       round(count_if(temp_ok) * 1000 / count(*)) / 10 AS temp_pct,
       round(count_if(rh_ok) * 1000 / count(*)) / 10 AS rh_pct,
       round(count_if(temp_ok AND rh_ok) * 1000 / count(*)) / 10 AS both_pct
FROM (SELECT *, temp BETWEEN 18 AND 24 AS temp_ok, rh BETWEEN 40 AND 60 AS rh_ok FROM daily_detail)
GROUP BY room, day
