SELECT vendorid, date_trunc('hour', make_timestamp(second * 1000000)) AS hour_start,
       count(DISTINCT trip_id) AS trips, count(*) AS seconds,
       fsum(greatest(fare_amount + tip_amount, 0) / d) AS earned,
       fsum(greatest(-fare_amount - tip_amount, 0) / d) AS refunded
FROM history_seconds
WHERE isfinite(fare_amount) AND isfinite(tip_amount)
GROUP BY 1, 2
