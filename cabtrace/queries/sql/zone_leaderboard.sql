WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY quarter_ms ORDER BY positions DESC, locationid)::INTEGER AS rank,
           positions / sum(positions) OVER (PARTITION BY quarter_ms) AS share
    FROM (
        SELECT floor("timestamp" / 900000)::BIGINT * 900000 AS quarter_ms, locationid, count(*) AS positions
        FROM gps_positions JOIN zones_of_gps_positions USING (lat, lon)
        GROUP BY 1, 2
    )
)
SELECT r.quarter_ms, r.rank, r.locationid,
       (SELECT zone FROM zones WHERE locationid = r.locationid ORDER BY feature_id LIMIT 1) AS zone,
       r.positions, r.share, earlier.rank AS previous_rank
FROM ranked r
LEFT JOIN ranked earlier ON earlier.locationid = r.locationid AND earlier.quarter_ms = r.quarter_ms - 900000
WHERE r.rank <= 10
