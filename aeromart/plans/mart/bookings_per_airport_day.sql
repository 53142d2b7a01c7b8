WITH airports AS (
    SELECT
        airport_code,
        CASE WHEN json_valid(airport_name) THEN airport_name ->> '$.en' END AS airport
    FROM airports_data
),
booked AS (
    SELECT book_date, departure_airport
    FROM bookings
    JOIN tickets USING (book_ref)
    JOIN ticket_flights USING (ticket_no)
    JOIN flights USING (flight_id)
)
SELECT book_date::DATE AS date, airport, count(*) AS num_of_bookings
FROM airports
LEFT JOIN booked ON departure_airport = airport_code
GROUP BY ALL
