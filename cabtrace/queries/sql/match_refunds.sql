WITH numbered AS (
    SELECT trip_id, fare_amount,
           (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid) AS ride,
           row_number() OVER (PARTITION BY ride, fare_amount ORDER BY trip_id) AS nth
    FROM trip_history
    WHERE isfinite(fare_amount)
)
SELECT r.trip_id AS refund_trip_id, r.fare_amount, c.trip_id AS charge_trip_id
FROM numbered r
LEFT JOIN numbered c
       ON c.ride IS NOT DISTINCT FROM r.ride AND c.fare_amount = -r.fare_amount AND c.nth = r.nth
WHERE r.fare_amount < 0
