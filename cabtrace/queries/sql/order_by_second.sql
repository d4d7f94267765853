SELECT * FROM pings WHERE day_of_week = 6 AND hour = 22 AND minute = 3 ORDER BY second, microsecond
