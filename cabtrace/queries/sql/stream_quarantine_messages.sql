SELECT partition_id, message_offset, sent_at, value, reason FROM checked_messages WHERE reason IS NOT NULL
