-- Every two locations within 25 km, each location with itself included.
SELECT
    here.location_name, there.location_name AS neighbour,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(there.latitude - here.latitude) / 2) ** 2
        + cos(radians(here.latitude)) * cos(radians(there.latitude))
        * sin(radians(there.longitude - here.longitude) / 2) ** 2
    ))) AS distance_km
FROM locations AS here, locations AS there
WHERE distance_km <= 25
