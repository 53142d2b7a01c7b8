WITH airports AS (
    SELECT
        airport_code,
        CASE WHEN json_valid(airport_name) THEN airport_name ->> '$.en' END AS airport
    FROM airports_data
)
SELECT strftime(book_date, '%d-%m-%Y') AS date, airport, count(*) AS num_of_bookings
FROM bookings
LEFT JOIN tickets USING (book_ref)
LEFT JOIN ticket_flights USING (ticket_no)
LEFT JOIN flights USING (flight_id)
LEFT JOIN airports ON departure_airport = airport_code
GROUP BY ALL
