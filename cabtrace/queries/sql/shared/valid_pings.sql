SELECT *, floor(epoch_us("timestamp") / 1000000)::BIGINT AS epoch_second
FROM pings
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
