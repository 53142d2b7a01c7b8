WITH airports AS (
    SELECT
        airport_code,
        CASE WHEN json_valid(airport_name) THEN airport_name ->> '$.en' END AS airport
    FROM airports_data
)
SELECT scheduled_departure::DATE AS date, airport, nullif(count(ticket_no), 0) AS num_of_passengers
FROM flights
LEFT JOIN ticket_flights USING (flight_id)
LEFT JOIN airports ON departure_airport = airport_code
GROUP BY ALL
