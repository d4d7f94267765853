SELECT epoch(DATE '2025-06-06' + clock::TIME)::BIGINT AS event_second,
       count(*) AS positions,
       count(*) FILTER (has_line) AS located,
       round(fsum(fare_amount) FILTER (isfinite(fare_amount)), 2) AS fare_sum,
       round(fsum(fare_amount + tip_amount) FILTER (isfinite(fare_amount + tip_amount)), 2) AS profit_sum
FROM trip_seconds
WHERE day_of_week = 6 AND hour(clock) IN (21, 22)
GROUP BY 1
