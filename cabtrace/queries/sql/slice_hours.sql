SELECT * FROM pings WHERE day_of_week = 6 AND hour IN (21, 22)
