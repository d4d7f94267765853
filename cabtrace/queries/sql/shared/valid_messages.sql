SELECT * FROM checked_messages WHERE reason IS NULL
