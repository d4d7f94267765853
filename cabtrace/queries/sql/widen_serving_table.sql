WITH variants AS (
    SELECT DISTINCT "timestamp", lat, lon, fare_amount, tip_amount, total_profit, vendor_id, day_of_week
    FROM valid_messages
), matches AS (
    SELECT "timestamp", lat, lon, fare_amount, tip_amount, total_profit,
           count(*) AS variants, min(vendor_id) AS vendor_id, min(day_of_week) AS day_of_week
    FROM variants GROUP BY ALL
)
SELECT s.lat, s.lon, s.fare_amount, s.tip_amount, s.total_profit, s."timestamp",
       CASE WHEN variants = 1 THEN vendor_id END AS vendor_id,
       CASE WHEN variants = 1 THEN day_of_week END AS day_of_week,
       CASE WHEN variants = 1 THEN 'filled' WHEN variants > 1 THEN 'ambiguous' ELSE 'unmatched' END AS status
FROM served_positions s LEFT JOIN matches m
  ON s."timestamp" = m."timestamp" AND s.lat IS NOT DISTINCT FROM m.lat AND s.lon IS NOT DISTINCT FROM m.lon
 AND s.fare_amount IS NOT DISTINCT FROM m.fare_amount AND s.tip_amount IS NOT DISTINCT FROM m.tip_amount
 AND s.total_profit IS NOT DISTINCT FROM m.total_profit
