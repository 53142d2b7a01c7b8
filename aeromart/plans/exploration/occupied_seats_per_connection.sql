WITH cities AS (
    SELECT airport_code, CASE WHEN json_valid(city) THEN city ->> '$.en' END AS city
    FROM airports_data
),
connected AS (
    SELECT flights.*, origin.city || '-' || destination.city AS connection
    FROM flights
    LEFT JOIN cities AS origin ON origin.airport_code = departure_airport
    LEFT JOIN cities AS destination ON destination.airport_code = arrival_airport
),
capacity AS (SELECT aircraft_code, count(*) AS seat_count FROM seats GROUP BY ALL),
boarded AS (SELECT flight_id, count(*) AS passes FROM boarding_passes GROUP BY ALL),
shares AS (
    SELECT connection, round(10000 * sum(passes) / sum(seat_count)) / 100 AS occupied_percentage
    FROM connected
    LEFT JOIN boarded USING (flight_id)
    LEFT JOIN capacity USING (aircraft_code)
    GROUP BY connection
    HAVING sum(passes) > 0
)
SELECT (row_number() OVER (ORDER BY occupied_percentage DESC, connection))::INTEGER AS place, *
FROM shares
