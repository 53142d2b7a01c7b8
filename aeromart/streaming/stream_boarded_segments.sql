SELECT ticket_no, flight_id, fare_conditions, amount, boarding_no, seat_no
FROM (SELECT DISTINCT * FROM ticket_flights)
JOIN (SELECT DISTINCT * FROM boarding_passes) USING (ticket_no, flight_id)
