WITH RECURSIVE dense AS (
    SELECT hour, floor(lon * 1024)::INTEGER AS cell_x, floor(lat * 1024)::INTEGER AS cell_y,
           count(*) AS pings
    FROM valid_pings
    GROUP BY 1, 2, 3
    QUALIFY count(*) * count(*) OVER (PARTITION BY hour) >= 2 * sum(count(*)) OVER (PARTITION BY hour)
), touching AS (
    SELECT a.hour, a.cell_x, a.cell_y, b.cell_x AS next_x, b.cell_y AS next_y
    FROM dense a JOIN dense b
      ON b.hour = a.hour AND abs(b.cell_x - a.cell_x) <= 1 AND abs(b.cell_y - a.cell_y) <= 1
), reached (hour, cell_x, cell_y, from_x, from_y) AS (
    SELECT hour, cell_x, cell_y, cell_x, cell_y FROM dense
    UNION
    SELECT hour, next_x, next_y, from_x, from_y FROM reached JOIN touching USING (hour, cell_x, cell_y)
), labelled AS (
    SELECT hour, cell_x, cell_y, min([from_x, from_y]) AS region FROM reached GROUP BY ALL
)
SELECT hour, cell_x, cell_y, pings, region[1] AS region_x, region[2] AS region_y,
       count(*) OVER (PARTITION BY hour, region) AS region_cells,
       sum(pings) OVER (PARTITION BY hour, region)::BIGINT AS region_pings
FROM dense JOIN labelled USING (hour, cell_x, cell_y)
