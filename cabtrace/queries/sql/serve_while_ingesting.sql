SELECT round_no, count("timestamp") AS positions, count(DISTINCT "timestamp" // 86400000) AS days,
       max("timestamp") AS newest_ms,
       count(*) FILTER ("timestamp" >= 1749247200000 AND "timestamp" < 1749247500000) AS range_positions
FROM (VALUES (0, NULL), (1, 1749247200000), (2, 1749247500000), (3, 1749250800000), (4, NULL), (5, NULL))
     AS rounds(round_no, until_ms)
LEFT JOIN valid_messages ON round_no >= 4 OR epoch_ms(sent_at) < until_ms
GROUP BY round_no
