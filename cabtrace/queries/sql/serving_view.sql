SELECT floor("timestamp" / 1000)::BIGINT AS event_second, count(*) AS positions,
       count(*) FILTER (lat IS NOT NULL AND lon IS NOT NULL) AS located,
       round(fsum(fare_amount) FILTER (isfinite(fare_amount)), 2) AS fare_sum,
       round(fsum(total_profit) FILTER (isfinite(total_profit)), 2) AS profit_sum
FROM gps_positions
GROUP BY 1
