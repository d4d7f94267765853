-- Where each trip is in each second, on the line between its zones' centres.
SELECT trip_id, pulocationid, dolocationid,
       pu_lon + seq / d * (do_lon - pu_lon) AS lon, pu_lat + seq / d * (do_lat - pu_lat) AS lat
FROM (SELECT *, unnest(range(d)) AS seq FROM centred_trips)
