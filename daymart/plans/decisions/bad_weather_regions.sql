WITH RECURSIVE unfit AS (SELECT location_name, valid_date FROM $bike_verdicts WHERE NOT answer),
links AS (
    SELECT valid_date, location_name, neighbour
    FROM $neighbour_pairs
    JOIN unfit USING (location_name)
    WHERE (neighbour, valid_date) IN (SELECT (location_name, valid_date) FROM unfit)
),
reached AS (
    FROM links
    UNION
    SELECT reached.valid_date, reached.location_name, links.neighbour
    FROM reached
    JOIN links ON links.valid_date = reached.valid_date AND links.location_name = reached.neighbour
)
SELECT location_name, valid_date, min(neighbour) AS region_name, count(*) AS region_size
FROM reached
GROUP BY ALL
