-- The rounded hourly means as whole hundredths, which add up exactly.
-- uses: hourly_rollup
SELECT room, hour_start, round(temp * 100)::BIGINT AS temp_e2, round(rh * 100)::BIGINT AS rh_e2
FROM hourly_rollup
