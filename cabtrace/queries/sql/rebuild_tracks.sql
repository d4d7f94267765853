WITH seconds AS (
    SELECT vendor_id, day_of_week, fare_amount, tip_amount,
           floor(epoch_us("timestamp") / 1000000)::BIGINT AS epoch_second, count(*) AS pings,
           count(DISTINCT (lat, lon)) FILTER (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
               AS positions
    FROM pings
    GROUP BY ALL
)
SELECT vendor_id, day_of_week, fare_amount, tip_amount,
       to_timestamp(min(epoch_second)) AS start_time, to_timestamp(max(epoch_second)) AS end_time,
       sum(pings)::BIGINT AS pings, max(positions) AS max_positions,
       fare_amount + tip_amount AS total_profit
FROM (
    SELECT *, epoch_second - row_number() OVER (
        PARTITION BY vendor_id, day_of_week, fare_amount, tip_amount ORDER BY epoch_second) AS track
    FROM seconds
)
GROUP BY vendor_id, day_of_week, fare_amount, tip_amount, track
