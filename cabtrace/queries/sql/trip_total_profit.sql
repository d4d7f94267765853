SELECT trip_id, fare_amount + tip_amount AS total_profit FROM trips
