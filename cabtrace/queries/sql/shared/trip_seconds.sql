-- One row per ping of the monthly file, without its random parts.
SELECT *, pickup + seq AS second, make_timestamp((pickup + seq) * 1000000) AS clock
FROM (
    SELECT trip_id, pu_feature_id, do_feature_id, day_of_week, pickup, has_line,
           fare_amount, tip_amount, unnest(range(pings)) AS seq
    FROM matched_trips
)
