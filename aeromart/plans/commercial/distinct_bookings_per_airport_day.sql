WITH airports AS (
    SELECT
        airport_code,
        CASE WHEN json_valid(airport_name) THEN airport_name ->> '$.en' END AS airport
    FROM airports_data
)
SELECT
    book_date::DATE AS date,
    airport,
    count(DISTINCT book_ref) AS bookings,
    count(DISTINCT ticket_no) AS tickets,
    count(*) AS segments
FROM (SELECT DISTINCT * FROM ticket_flights)
JOIN tickets USING (ticket_no)
JOIN bookings USING (book_ref)
JOIN flights USING (flight_id)
JOIN airports ON departure_airport = airport_code
GROUP BY ALL
