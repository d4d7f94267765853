SELECT * FROM gps_positions WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
