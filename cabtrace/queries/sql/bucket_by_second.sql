SELECT s.second::INTEGER AS second,
       count(p.second) AS pings,
       coalesce(
           list(struct_pack(microsecond, vendor_id, lat, lon, total_profit)
                ORDER BY microsecond, vendor_id NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST,
                         total_profit NULLS FIRST) FILTER (p.second IS NOT NULL),
           []) AS members
FROM range(60) s (second)
LEFT JOIN (SELECT * FROM pings WHERE day_of_week = 6 AND hour = 22 AND minute = 3) p
       ON p.second = s.second
GROUP BY 1
ORDER BY 1
