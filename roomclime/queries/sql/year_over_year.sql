-- uses: room_comparison
WITH months AS (
    SELECT room, TRY_CAST(bucket_key || '-01' AS DATE) AS month_start, temp, rh
    FROM room_comparison
    WHERE grain = 'month'
)
SELECT this.*, round(this.temp - earlier.temp, 2) AS temp_change,
       round(this.rh - earlier.rh, 2) AS rh_change
FROM months this
LEFT JOIN months earlier
    ON earlier.room = this.room AND earlier.month_start + INTERVAL 1 YEAR = this.month_start
