SELECT hour_ms, band, count(*) AS positions,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_ms) AS share,
       fsum(tip_amount) FILTER (tipped) / fsum(fare_amount) FILTER (tipped) AS tip_rate
FROM (
    SELECT *, floor("timestamp" / 3600000)::BIGINT * 3600000 AS hour_ms,
           CASE WHEN fare_amount IS NULL OR NOT isfinite(fare_amount) THEN 'unknown'
                WHEN fare_amount < 0 THEN 'refund'
                WHEN fare_amount < 10 THEN 'under_10'
                WHEN fare_amount < 20 THEN '10_to_20'
                WHEN fare_amount < 40 THEN '20_to_40'
                ELSE '40_and_up' END AS band,
           isfinite(fare_amount) AND fare_amount > 0 AND isfinite(tip_amount) AND tip_amount >= 0 AS tipped
    FROM gps_positions
)
GROUP BY 1, 2
