WITH airports AS (
    SELECT
        airport_code,
        CASE WHEN json_valid(airport_name) THEN airport_name ->> '$.en' END AS airport
    FROM airports_data
),
sold AS (SELECT flight_id, count(*) AS passengers FROM ticket_flights GROUP BY ALL),
capacity AS (
    SELECT aircraft_code, count(*) AS seat_count
    FROM seats
    JOIN aircrafts_data USING (aircraft_code)
    GROUP BY ALL
)
SELECT
    scheduled_departure::DATE AS date,
    airport,
    100 * sum(passengers) / sum(seat_count) AS avg_occupancy_percent
FROM flights
LEFT JOIN sold USING (flight_id)
LEFT JOIN capacity USING (aircraft_code)
LEFT JOIN airports ON departure_airport = airport_code
GROUP BY ALL
