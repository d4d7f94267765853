SELECT floor(lon * 1024)::INTEGER AS cell_x, floor(lat * 1024)::INTEGER AS cell_y,
       count(*) AS positions, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT "timestamp" // 1000) AS seconds_occupied,
       avg(fare_amount) FILTER (isfinite(fare_amount) AND fare_amount > 0) AS mean_fare
FROM gps_positions
WHERE "timestamp" >= 1749247200000 AND "timestamp" < 1749247500000
  AND lon >= -44.10 AND lon < -43.95 AND lat >= 40.60 AND lat < 40.72
GROUP BY 1, 2
