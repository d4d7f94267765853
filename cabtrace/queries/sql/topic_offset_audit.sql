SELECT partition_id, count(*) AS records,
       count(*) FILTER (reason IS NULL) AS valid, count(reason) AS rejected,
       min(message_offset) AS first_offset, max(message_offset) + 1 AS next_offset,
       coalesce(sum(gap), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (gap > 0) AS gaps, coalesce(max(gap), 0) AS longest_gap,
       count(*) FILTER (backwards) AS sent_out_of_order
FROM (
    SELECT *, message_offset - lag(message_offset) OVER offsets - 1 AS gap,
           sent_at < lag(sent_at) OVER offsets AS backwards
    FROM checked_messages
    WINDOW offsets AS (PARTITION BY partition_id ORDER BY message_offset)
)
GROUP BY 1
