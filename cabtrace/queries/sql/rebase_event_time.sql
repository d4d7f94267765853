SELECT vendor_id,
       TIMESTAMPTZ '2025-06-06 00:00:00+00' + to_hours(hour) + to_minutes(minute) + to_seconds(second)
           + to_microseconds(microsecond) AS "timestamp",
       lat, lon, day_of_week, fare_amount, tip_amount, total_profit
FROM pings
