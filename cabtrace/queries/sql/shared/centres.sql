SELECT locationid, (min(west) + max(east)) / 2 AS lon, (min(south) + max(north)) / 2 AS lat
FROM shapes
WHERE locationid IS NOT NULL
GROUP BY locationid
