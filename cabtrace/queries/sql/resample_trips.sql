SELECT trip_id, tick, vendorid AS vendor_id, (tick - pickup) / d AS fraction,
       pu_lat + fraction * (do_lat - pu_lat) AS lat, pu_lon + fraction * (do_lon - pu_lon) AS lon
FROM (SELECT *, unnest(range(pickup, dropoff)) AS tick FROM centred_trips)
WHERE tick % 15 = 0
