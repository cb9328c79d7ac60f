WITH gate AS $quality_gate
SELECT location_name, neighbour AS nearest_name, distance_km
FROM gate
LEFT JOIN (
    FROM $neighbour_pairs WHERE neighbour IN (SELECT location_name FROM gate WHERE gate_open)
) USING (location_name)
WHERE NOT gate_open
QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY distance_km, neighbour) = 1
