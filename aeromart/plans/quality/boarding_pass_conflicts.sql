WITH passes AS (SELECT DISTINCT * FROM boarding_passes WHERE seat_no IS NOT NULL)
SELECT ticket_no, flight_id, 'seat_shared' AS problem, seat_no
FROM passes
QUALIFY count(*) OVER (PARTITION BY flight_id, seat_no) > 1
UNION
SELECT ticket_no, flight_id, 'seat_not_on_aircraft', seat_no
FROM passes
JOIN flights USING (flight_id)
ANTI JOIN seats USING (aircraft_code, seat_no)
WHERE aircraft_code IN (SELECT aircraft_code FROM seats)
UNION
SELECT ticket_no, flight_id, 'other_cabin', seat_no
FROM passes
JOIN flights USING (flight_id)
JOIN seats USING (aircraft_code, seat_no)
JOIN ticket_flights USING (ticket_no, flight_id)
WHERE seats.fare_conditions <> ticket_flights.fare_conditions
