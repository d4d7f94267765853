SELECT a.locationid AS from_locationid, b.locationid AS to_locationid,
       count(*) AS crossings, count(DISTINCT vendor_id) AS vendors,
       to_timestamp(min(epoch_second) + 1) AS first_crossing,
       to_timestamp(max(epoch_second) + 1) AS last_crossing
FROM ping_moves m
JOIN zones_of_pings a ON a.lat = m.lat AND a.lon = m.lon
JOIN zones_of_pings b ON b.lat = m.next_lat AND b.lon = m.next_lon
WHERE a.locationid != b.locationid
GROUP BY 1, 2
