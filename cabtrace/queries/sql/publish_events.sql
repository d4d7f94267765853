SELECT * FROM moved_pings
