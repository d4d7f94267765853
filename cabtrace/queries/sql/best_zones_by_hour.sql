SELECT day_of_week, hour,
       row_number() OVER (PARTITION BY day_of_week, hour ORDER BY profit_per_hour DESC, pulocationid)::INTEGER
           AS rank,
       pulocationid, trips, seconds, profit_cents, profit_per_hour
FROM (
    SELECT day_of_week, hour(tpep_pickup_datetime)::INTEGER AS hour, pulocationid,
           count(*) AS trips, sum(d)::BIGINT AS seconds,
           sum(round(fare_amount * 100) + round(tip_amount * 100))::BIGINT AS profit_cents,
           36 * profit_cents / seconds AS profit_per_hour
    FROM known_history
    WHERE d BETWEEN 1 AND 21600 AND fare_amount > 0 AND fare_amount <= 1000
      AND tip_amount BETWEEN 0 AND 1000
    GROUP BY 1, 2, 3
    HAVING count(*) >= 3
)
QUALIFY rank <= 5
