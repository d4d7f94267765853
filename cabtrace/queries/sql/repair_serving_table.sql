SELECT "timestamp" - ("timestamp" % 86400000 + 86400000) % 86400000 AS day_ms,
       sum(s)::BIGINT AS rows_before, sum(greatest(due - s, 0))::BIGINT AS inserted,
       sum(greatest(s - due, 0))::BIGINT AS removed, sum(due)::BIGINT AS rows_after
FROM (SELECT *, CASE WHEN "timestamp" >= 1749243600000 THEN m ELSE greatest(m, s) END AS due FROM counted_events)
GROUP BY day_ms
