SELECT * FROM gps_messages
