SELECT "timestamp", count(*) FILTER (is_message) AS m, count(*) FILTER (NOT is_message) AS s
FROM (SELECT "timestamp", lat, lon, fare_amount, tip_amount, total_profit, true AS is_message FROM valid_messages
      UNION ALL
      SELECT "timestamp", lat, lon, fare_amount, tip_amount, total_profit, false FROM served_positions)
GROUP BY "timestamp", lat, lon, fare_amount, tip_amount, total_profit
