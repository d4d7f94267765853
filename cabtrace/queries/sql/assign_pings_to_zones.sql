SELECT vendor_id, "timestamp", microsecond, p.lat, p.lon, z.locationid, z.borough, z.zone
FROM pings p
LEFT JOIN zones_of_pings found USING (lat, lon)
LEFT JOIN zones z ON z.feature_id = found.feature_id
