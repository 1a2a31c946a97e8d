-- uses: daily_detail
SELECT * EXCLUDE (ts) FROM daily_detail QUALIFY day = max(day) OVER (PARTITION BY room)
