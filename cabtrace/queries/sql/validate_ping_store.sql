WITH counts AS (
    SELECT count(*) AS total,
           count(*) FILTER (lat IS NULL OR lon IS NULL) AS null_position,
           count(*) FILTER (lat IS NOT NULL AND lon IS NOT NULL
               AND NOT (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)) AS position_out_of_range,
           count(*) FILTER (hour != hour(utc) OR minute != minute(utc) OR second != second(utc))
               AS clock_mismatch,
           count(*) FILTER (day_of_week != dayofweek(utc) + 1) AS weekday_mismatch,
           count(*) FILTER (microsecond NOT BETWEEN 0 AND 999999) AS microsecond_out_of_range,
           count(*) FILTER ((total_profit IS NULL) != (profit IS NULL)
               OR isfinite(total_profit) AND isfinite(profit) AND abs(total_profit - profit) > 0.005)
               AS profit_mismatch,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pings)) AS repeated_row
    FROM (
        SELECT *, make_timestamp(epoch_us("timestamp")) AS utc, fare_amount + tip_amount AS profit
        FROM pings
    )
)
SELECT check_name, failing, total
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total)) INTO NAME check_name VALUE failing)
