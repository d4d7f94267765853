WITH paid AS (SELECT * FROM known_history WHERE isfinite(fare_amount) AND fare_amount > 0)
SELECT a.trip_id, count(*) AS partners,
       first(b.trip_id ORDER BY abs(a.pickup - b.pickup), b.trip_id) AS nearest_trip_id,
       min(abs(a.pickup - b.pickup)) AS gap_seconds
FROM paid a JOIN paid b USING (pulocationid, dolocationid)
WHERE a.trip_id != b.trip_id AND abs(a.pickup - b.pickup) <= 300
GROUP BY 1
