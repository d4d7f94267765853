SELECT lat, lon, fare_amount, tip_amount, total_profit, "timestamp" FROM valid_messages
