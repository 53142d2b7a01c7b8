SELECT
    departure_airport,
    arrival_airport,
    fare_conditions,
    count(*) AS ticketed,
    count(*) - count(boarding_no) AS no_shows,
    100 * (count(*) - count(boarding_no)) / count(*) AS no_show_percent
FROM flights
JOIN (SELECT DISTINCT * FROM ticket_flights) USING (flight_id)
LEFT JOIN (SELECT DISTINCT * FROM boarding_passes) USING (ticket_no, flight_id)
WHERE status = 'Arrived' AND flight_id IN (SELECT flight_id FROM boarding_passes)
GROUP BY ALL
