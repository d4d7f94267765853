WITH sent AS (
    SELECT "timestamp", lat, lon, fare_amount, tip_amount, total_profit,
           CASE WHEN epoch_ms(sent_at) < 1749247200000 THEN 0 WHEN epoch_ms(sent_at) < 1749247500000 THEN 1
                WHEN epoch_ms(sent_at) < 1749250800000 THEN 2 ELSE 3 END AS delivery
    FROM valid_messages
    UNION ALL
    SELECT "timestamp", lat, lon, fare_amount, tip_amount, total_profit, NULL
    FROM served_positions WHERE "timestamp" < 1749247200000
), counted AS (
    SELECT "timestamp", count(*) FILTER (delivery IS NULL) AS served, count(*) FILTER (delivery = 0) AS consumed,
           count(*) FILTER (delivery = 1) AS first, count(*) FILTER (delivery = 2) AS second,
           count(*) FILTER (delivery = 3) AS third
    FROM sent GROUP BY "timestamp", lat, lon, fare_amount, tip_amount, total_profit
), history AS (
    SELECT *, first + CASE WHEN "timestamp" >= 1749243600000 THEN consumed ELSE greatest(consumed, served) END
              AS repaired,
           second + (repaired > 0 AND "timestamp" >= 1748908800000)::INT AS compacted,
           ("timestamp" % 86400000 + 86400000) % 86400000 AS ms
    FROM counted
)
SELECT round_no, "timestamp" - ms AS day_ms, sum(copies)::BIGINT AS positions, count(*) AS events,
       sum(ms * copies)::BIGINT AS ms_sum
FROM (SELECT *, unnest([0, 1, 2, 3]) AS round_no, unnest([served, repaired, compacted, compacted + third]) AS copies
      FROM history)
WHERE copies > 0
GROUP BY round_no, day_ms
