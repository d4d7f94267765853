-- Every ping at its time of day on 6 June 2025, with non-finite values as null.
SELECT vendor_id,
       epoch_us(TIMESTAMP '2025-06-06')
           + (hour * 3600::BIGINT + minute * 60 + second) * 1000000 + microsecond AS event_us,
       if(isfinite(lat), lat, NULL) AS lat,
       if(isfinite(lon), lon, NULL) AS lon,
       day_of_week,
       if(isfinite(fare_amount), fare_amount, NULL) AS fare_amount,
       if(isfinite(tip_amount), tip_amount, NULL) AS tip_amount,
       if(isfinite(total_profit), total_profit, NULL) AS total_profit
FROM pings
