SELECT "timestamp" - ("timestamp" % 60000 + 60000) % 60000 AS minute_ms,
       sum(m)::BIGINT AS messages, sum(s)::BIGINT AS served,
       sum(greatest(m - s, 0))::BIGINT AS lost,
       sum(CASE WHEN m > 0 THEN greatest(s - m, 0) ELSE 0 END)::BIGINT AS doubled,
       sum(CASE WHEN m = 0 THEN s ELSE 0 END)::BIGINT AS unmatched,
       lost = 0 AND doubled = 0 AND unmatched = 0 AS in_sync
FROM counted_events
GROUP BY minute_ms
