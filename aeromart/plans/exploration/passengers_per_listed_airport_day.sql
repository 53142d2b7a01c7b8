WITH airports AS (
    SELECT
        airport_code,
        CASE WHEN json_valid(airport_name) THEN airport_name ->> '$.en' END AS airport
    FROM airports_data
)
SELECT
    strftime(scheduled_departure, '%d-%m-%Y') AS date,
    airport,
    nullif(count(ticket_no), 0) AS num_of_passengers
FROM airports
LEFT JOIN flights ON departure_airport = airport_code
LEFT JOIN ticket_flights USING (flight_id)
GROUP BY ALL
