-- Every topic record with its fields and, unless it is valid, the reason.
-- DuckDB's JSON reader allows NaN and trailing commas, so those are looked for outside strings.
WITH objects AS (
    SELECT *,
           CASE WHEN json_valid(value) AND regexp_matches(value, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(value, '"([^"\\]|\\.)*"', '""', 'g'),
                                        '(?i)nan|inf|,\s*[}\]]')
                THEN value END AS object
    FROM gps_messages
), fields AS (
    SELECT *,
           json_extract(object, ['$.timestamp', '$.lat', '$.lon', '$.fare_amount', '$.tip_amount',
                                 '$.total_profit', '$.vendor_id', '$.day_of_week']) AS raw,
           [CASE WHEN json_type(f) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN f::DOUBLE END
            FOR f IN raw[1:6]] AS numbers,
           [CASE WHEN json_type(f) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(f AS INTEGER) END
            FOR f IN raw[7:8]] AS integers
    FROM objects
)
SELECT partition_id, message_offset, sent_at, value,
       integers[1] AS vendor_id, TRY_CAST(floor(numbers[1]) AS BIGINT) AS "timestamp",
       numbers[2] AS lat, numbers[3] AS lon, integers[2] AS day_of_week,
       numbers[4] AS fare_amount, numbers[5] AS tip_amount, numbers[6] AS total_profit,
       CASE WHEN object IS NULL THEN 'malformed'
            WHEN NOT coalesce(numbers[1] >= 0 AND numbers[1] < 4102444800000, false) THEN 'bad_time'
            WHEN len([f FOR f IN raw IF json_type(f) != 'NULL'])
               > len([n FOR n IN numbers IF isfinite(n)]) + list_count(integers) THEN 'bad_field'
       END AS reason
FROM fields
