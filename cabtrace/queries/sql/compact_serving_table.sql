SELECT floor("timestamp" / 86400000)::BIGINT * 86400000 AS day_ms,
       sum(copies)::BIGINT AS rows_before,
       sum(if(is_expired, copies, 0))::BIGINT AS expired,
       sum(if(is_expired, 0, copies - 1))::BIGINT AS duplicates,
       count(*) FILTER (NOT is_expired) AS rows_after
FROM (SELECT *, "timestamp" < 1748908800000 AS is_expired, count(*) AS copies FROM gps_positions GROUP BY ALL)
GROUP BY 1
