SELECT DISTINCT vendor_id, "timestamp", lat, lon, day_of_week, fare_amount, tip_amount, total_profit
FROM valid_messages
