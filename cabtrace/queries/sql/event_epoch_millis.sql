SELECT vendor_id,
       (epoch_us(TIMESTAMP '2025-06-06')
           + (hour * 3600::BIGINT + minute * 60 + second) * 1000000 + microsecond) / 1000 AS "timestamp",
       lat, lon, day_of_week, fare_amount, tip_amount, total_profit
FROM pings
