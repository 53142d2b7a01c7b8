WITH points AS (
    SELECT
        airport_code,
        regexp_extract_all(coordinates, '-?[0-9]+(?:\.[0-9]+)?') AS numbers,
        radians(numbers[1]::DOUBLE) AS long,
        radians(numbers[2]::DOUBLE) AS lat
    FROM airports_data
), measured AS (
    SELECT
        departure_airport,
        arrival_airport,
        aircraft_code,
        sqrt(
            (cos(a.lat) * cos(a.long) - cos(b.lat) * cos(b.long)) ** 2
            + (cos(a.lat) * sin(a.long) - cos(b.lat) * sin(b.long)) ** 2
            + (sin(a.lat) - sin(b.lat)) ** 2
        ) AS chord,
        2 * 6371 * asin(if(chord > 2, 1, chord / 2)) AS distance_km,
        range_km
    FROM flights
    JOIN points AS a ON a.airport_code = departure_airport
    JOIN points AS b ON b.airport_code = arrival_airport
    JOIN aircrafts_data USING (aircraft_code)
    WHERE status <> 'Cancelled'
)
SELECT * EXCLUDE (chord), count(*) AS flights
FROM measured
WHERE distance_km > range_km
GROUP BY ALL
