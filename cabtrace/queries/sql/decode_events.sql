SELECT c.partition_id, c.message_offset, v.vendor_id, v."timestamp", v.lat, v.lon, v.day_of_week,
       v.fare_amount, v.tip_amount, v.total_profit, c.reason
FROM checked_messages c LEFT JOIN valid_messages v USING (partition_id, message_offset)
