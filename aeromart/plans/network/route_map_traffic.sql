WITH points AS (
    SELECT
        airport_code,
        regexp_extract_all(coordinates, '-?\d+(\.\d+)?')[1]::DOUBLE AS long,
        regexp_extract_all(coordinates, '-?\d+(\.\d+)?')[2]::DOUBLE AS lat
    FROM airports_data
),
sold AS (SELECT flight_id, count(DISTINCT ticket_no) AS carried FROM ticket_flights GROUP BY ALL),
capacity AS (SELECT aircraft_code, count(*) AS seat_count FROM seats GROUP BY ALL),
routes AS (
    SELECT
        departure_airport,
        arrival_airport,
        a.long AS departure_long,
        a.lat AS departure_lat,
        b.long AS arrival_long,
        b.lat AS arrival_lat,
        2 * 6371 * asin(sqrt(
            sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.long - a.long) / 2) ** 2
        )) AS distance_km,
        count(*) AS flights,
        coalesce(sum(carried), 0)::BIGINT AS passengers,
        coalesce(sum(seat_count), 0)::BIGINT AS seats
    FROM flights
    LEFT JOIN sold USING (flight_id)
    LEFT JOIN capacity USING (aircraft_code)
    LEFT JOIN points AS a ON a.airport_code = departure_airport
    LEFT JOIN points AS b ON b.airport_code = arrival_airport
    WHERE status <> 'Cancelled'
    GROUP BY ALL
)
SELECT *, passengers * distance_km AS passenger_km, seats * distance_km AS seat_km
FROM routes
