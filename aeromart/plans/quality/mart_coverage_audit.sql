WITH named AS (
    SELECT
        flight_id,
        true AS is_known,
        scheduled_departure::DATE AS date,
        CASE WHEN json_valid(airport_name) THEN airport_name ->> '$.en' END AS airport
    FROM flights
    LEFT JOIN airports_data ON departure_airport = airport_code
), entries AS (
    SELECT 'num_of_flights' AS measure, is_known, date, airport FROM named
    UNION ALL
    SELECT 'num_of_passengers', is_known, date, airport
    FROM ticket_flights LEFT JOIN named USING (flight_id)
    UNION ALL
    SELECT 'num_of_bookings', is_known, book_date::DATE, airport
    FROM ticket_flights
    LEFT JOIN named USING (flight_id)
    LEFT JOIN tickets USING (ticket_no)
    LEFT JOIN bookings USING (book_ref)
)
SELECT
    measure,
    CASE
        WHEN is_known IS NULL THEN 'unknown_flight'
        WHEN airport IS NULL THEN 'unnamed_airport'
        WHEN date IS NULL THEN 'no_date'
        WHEN EXISTS (FROM named WHERE date = entries.date AND airport = entries.airport)
            THEN 'counted'
        ELSE 'no_flight_that_day'
    END AS fate,
    count(*) AS source_rows
FROM entries
GROUP BY 1, 2
