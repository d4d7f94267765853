-- Pairs of consecutive seconds of one ride key that each have a single position.
WITH single AS (
    SELECT vendor_id, day_of_week, fare_amount, tip_amount, epoch_second,
           min(lat) AS lat, min(lon) AS lon
    FROM valid_pings
    GROUP BY ALL
    HAVING count(DISTINCT (lat, lon)) = 1
)
SELECT a.vendor_id, a.epoch_second, a.lat, a.lon, b.lat AS next_lat, b.lon AS next_lon
FROM single a JOIN single b
  ON b.epoch_second = a.epoch_second + 1
 AND b.day_of_week = a.day_of_week
 AND b.vendor_id IS NOT DISTINCT FROM a.vendor_id
 AND b.fare_amount IS NOT DISTINCT FROM a.fare_amount
 AND b.tip_amount IS NOT DISTINCT FROM a.tip_amount
