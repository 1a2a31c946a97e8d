-- Only quarters are exact ties at one decimal, so they alone need a push away from zero.
-- uses: valid_readings
SELECT metric, value,
       printf('%.1f', value)::DOUBLE AS stored,
       printf('%.0f', value * 10)::DOUBLE / 10 AS scaled,
       coalesce(
           printf('%.1f', CASE WHEN abs(value) % 0.5 = 0.25 THEN value + sign(value) * 0.01
                               ELSE value END),
           '—') AS label,
       trunc(value)::BIGINT AS whole,
       format('{:,}', count(*)) AS n_label
FROM (
    SELECT unnest(['temp', 'rh', 'dpt', 'vpd', 'abs_hum']) AS metric,
           unnest([temp, rh, dpt, vpd, abs_hum]) + 0.0 AS value
    FROM valid_readings
)
GROUP BY metric, value
