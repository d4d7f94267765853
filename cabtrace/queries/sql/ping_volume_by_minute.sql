WITH made AS (
    SELECT trip_id, day_of_week,
           make_timestamp(unnest(range(pickup, pickup + greatest(d, 1))) * 1000000) AS moment
    FROM timed_history
    JOIN zones p ON p.locationid = pulocationid
    JOIN zones q ON q.locationid = dolocationid
    WHERE d IS NOT NULL
), minutes AS (
    SELECT day_of_week, hour(moment) AS hour, minute(moment) AS minute,
           count(*) AS pings, count(DISTINCT trip_id) AS trips,
           list_max(map_values(histogram(second(moment))))::BIGINT AS peak_per_second
    FROM made
    GROUP BY 1, 2, 3
)
SELECT day_of_week::INTEGER AS day_of_week, hour::INTEGER AS hour, minute::INTEGER AS minute,
       coalesce(pings, 0) AS pings, coalesce(trips, 0) AS trips,
       coalesce(peak_per_second, 0) AS peak_per_second
FROM (SELECT n // 1440 + 1 AS day_of_week, n // 60 % 24 AS hour, n % 60 AS minute FROM range(10080) week (n))
LEFT JOIN minutes USING (day_of_week, hour, minute)
