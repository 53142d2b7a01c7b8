SELECT
    'booking_without_ticket' AS rule,
    count(*) AS checked_rows,
    count(*) FILTER (book_ref NOT IN (SELECT book_ref FROM tickets)) AS failed_rows
FROM bookings
UNION ALL
SELECT
    'ticket_without_booking',
    count(*),
    count(*) FILTER (book_ref NOT IN (SELECT book_ref FROM bookings))
FROM tickets
UNION ALL
SELECT
    'ticket_without_segment',
    count(*),
    count(*) FILTER (ticket_no NOT IN (SELECT ticket_no FROM ticket_flights))
FROM tickets
UNION ALL
SELECT
    'segment_without_ticket',
    count(*),
    count(*) FILTER (ticket_no NOT IN (SELECT ticket_no FROM tickets))
FROM ticket_flights
UNION ALL
SELECT
    'segment_without_flight',
    count(*),
    count(*) FILTER (flight_id NOT IN (SELECT flight_id FROM flights))
FROM ticket_flights
UNION ALL
SELECT 'pass_without_segment', count(*), count(*) FILTER (fare_conditions IS NULL)
FROM boarding_passes
LEFT JOIN (SELECT DISTINCT * FROM ticket_flights) USING (ticket_no, flight_id)
UNION ALL
SELECT
    'unknown_departure_airport',
    count(*),
    count(*) FILTER (departure_airport NOT IN (SELECT airport_code FROM airports_data))
FROM flights
UNION ALL
SELECT
    'unknown_arrival_airport',
    count(*),
    count(*) FILTER (arrival_airport NOT IN (SELECT airport_code FROM airports_data))
FROM flights
UNION ALL
SELECT
    'unknown_aircraft',
    count(*),
    count(*) FILTER (aircraft_code NOT IN (SELECT aircraft_code FROM aircrafts_data))
FROM flights
UNION ALL
SELECT
    'flight_without_seats',
    count(*),
    count(*) FILTER (aircraft_code NOT IN (SELECT aircraft_code FROM seats))
FROM flights
UNION ALL
SELECT
    'seat_without_aircraft',
    count(*),
    count(*) FILTER (aircraft_code NOT IN (SELECT aircraft_code FROM aircrafts_data))
FROM seats
